"""DuckDB SQL equivalents of the non-recurrent graph network jobs."""

from fundtrail.plans.ingest_sql import VALID_TRANSFERS
from fundtrail.plans.model_inputs_sql import zero_vector_sql
from fundtrail.plans.temporal_graph_sql import (
    ACCOUNT_DICTIONARY,
    EVENT_LEGS,
    EVENTS,
    LAST_MESSAGES,
    TEMPORAL_GRAPH,
)


def _affine_sql(layer: str, input_expr: str) -> str:
    units_sql = f"""(SELECT [{{'w': weights[i * n_in + 1 : (i + 1) * n_in], 'b': bias[i + 1]}} FOR i IN range(n_out)]
                 FROM model_weights WHERE layer = '{layer}')"""
    return f"list_transform({units_sql}, lambda unit: unit.b + list_dot_product(unit.w, {input_expr}))"


def _time_encoding_sql(gap_expr: str) -> str:
    return f"list_transform({_affine_sql('time_enc', f'[CAST({gap_expr} AS DOUBLE)]')}, lambda angle: cos(angle))"


_VECTORS = f"""(
    SELECT acct, node_id, coalesce(CAST(embedding AS DOUBLE[]), {zero_vector_sql(128)}) AS x
    FROM ({ACCOUNT_DICTIONARY}) LEFT JOIN acct_embeddings USING (acct))"""

_PROJECTED_VECTORS = f"SELECT acct, node_id, {_affine_sql('link_src', 'x')} AS a, {_affine_sql('link_dst', 'x')} AS b FROM {_VECTORS}"


def _link_logit_sql(payer_alias: str, payee_alias: str) -> str:
    return (
        _affine_sql(
            "link_out",
            f"[greatest(0, {payer_alias}.a[k] + {payee_alias}.b[k]) FOR k IN range(1, 129)]",
        )
        + "[1]"
    )


TIME_ENCODING = f"SELECT acct, batch_id, time_gap, {_time_encoding_sql('time_gap')} AS encoding FROM ({LAST_MESSAGES})"

EDGE_MESSAGES = f"""
    WITH vectors AS {_VECTORS}
    SELECT m.acct, txn_id, counterparty, own.x || other.x || msg || {_time_encoding_sql("time_gap")} AS message
    FROM (FROM ({LAST_MESSAGES}) QUALIFY batch_id = max(batch_id) OVER (PARTITION BY acct)) m
    JOIN {EVENTS} USING (txn_id) JOIN vectors own ON own.acct = m.acct
    JOIN vectors other ON other.acct = counterparty"""

NEIGHBOR_ATTENTION = f"""
    WITH legs AS {EVENT_LEGS}, nodes AS MATERIALIZED (
        SELECT acct, last_update, {_affine_sql("att_query", "x")} AS q, {_affine_sql("att_key", "x")} AS k,
               {_affine_sql("att_value", "x")} AS v, {_affine_sql("att_self", "x")} AS own
        FROM {_VECTORS} JOIN (SELECT acct, max(t) AS last_update FROM legs GROUP BY acct) USING (acct)
    ), recent AS MATERIALIZED (
        SELECT l.acct, other, place, {_time_encoding_sql("last_update - t")} || msg AS edge
        FROM (SELECT *, row_number() OVER (PARTITION BY acct ORDER BY seq DESC) AS place FROM legs
              QUALIFY place <= 15) l
        JOIN nodes ON nodes.acct = other
    ), elements AS (
        SELECT r.acct, place, unnest(range(128)) AS i, unnest(target.q) AS q, unnest(target.own) AS own,
               unnest(source.k) AS k, unnest(source.v) AS v, unnest({_affine_sql("att_edge", "edge")}) AS e
        FROM recent r JOIN nodes target ON target.acct = r.acct JOIN nodes source ON source.acct = other
    ), shares AS (
        SELECT acct, place, i // 64 AS head, exp(sum(q * (k + e)) / 8) AS share FROM elements GROUP BY ALL
    )
    SELECT acct, CAST(max(n) AS INT) AS n_neighbors, list(value ORDER BY i) AS attended
    FROM (SELECT acct, i, count(*) AS n, sum(share * (v + e)) / sum(share) + any_value(own) AS value
          FROM (SELECT *, i // 64 AS head FROM elements) JOIN shares USING (acct, place, head) GROUP BY acct, i)
    GROUP BY acct"""

LINK_SCORES = f"""
    WITH nodes AS MATERIALIZED ({_PROJECTED_VECTORS})
    SELECT *, 1 / (1 + exp(-logit)) AS probability
    FROM (SELECT from_acct, to_acct, n_transfers, {_link_logit_sql("payer", "payee")} AS logit
          FROM (SELECT from_acct, to_acct, count(*) AS n_transfers FROM {VALID_TRANSFERS} GROUP BY ALL)
          JOIN nodes payer ON payer.acct = from_acct JOIN nodes payee ON payee.acct = to_acct)"""

LINK_LOSS = f"""
    WITH nodes AS MATERIALIZED ({_PROJECTED_VECTORS}), events AS (
        SELECT *, min(dst) OVER () + seq::HUGEINT * 2654435761 % (max(dst) OVER () - min(dst) OVER () + 1) AS fake_dst
        FROM ({TEMPORAL_GRAPH})
    ), scored AS (
        SELECT seq, {_link_logit_sql("payer", "payee")} AS real_logit, {_link_logit_sql("payer", "fake")} AS fake_logit
        FROM events JOIN nodes payer ON payer.node_id = src JOIN nodes payee ON payee.node_id = dst
        JOIN nodes fake ON fake.node_id = fake_dst
    )
    SELECT *, real_loss + fake_loss AS batch_loss, avg(real_loss + fake_loss) OVER () AS epoch_loss
    FROM (SELECT seq // 4096 AS batch_id, count(*) AS n_events, avg(ln(1 + exp(-real_logit))) AS real_loss,
                 avg(ln(1 + exp(fake_logit))) AS fake_loss
          FROM scored GROUP BY 1)"""

NODE_SCORES = f"""
    WITH hidden AS MATERIALIZED (
        SELECT acct, [greatest(0, h) FOR h IN {_affine_sql("node_hidden", "CAST(embedding AS DOUBLE[])")}] AS x
        FROM acct_embeddings
    )
    SELECT *, 1 / (1 + exp(-logit)) AS probability, logit > 0 AS flagged
    FROM (SELECT acct, {_affine_sql("node_out", "x")}[1] AS logit FROM hidden)"""
