"""DuckDB reference queries for the temporal-graph jobs."""

from fundtrail.plans.accounts_sql import LEGS, IS_NIGHT, legs_sql
from fundtrail.plans.ingest_sql import (
    LOADED_LINES,
    VALID_TRANSFERS,
    valid_transfers_sql,
)
from fundtrail.plans.transfers_sql import DIGITS

_EDGE_FEATURE_COLUMNS = "log_amt, is_night, weekday, first_digit, self_flag, is_foreign"

EVENTS = f"""(
    SELECT *, seq // 4096 AS batch_id, [{_EDGE_FEATURE_COLUMNS}] AS msg
    FROM (SELECT txn_id, from_acct, to_acct, txn_date::BIGINT * 10000 + hh * 100 + mm AS t,
                 ln(1 + txn_amt) AS log_amt, if({IS_NIGHT}, 1, 0) AS is_night, CAST(isodow(txn_ts) - 1 AS INT) AS weekday,
                 {DIGITS["first"]} AS first_digit, if(is_self_txn = 'Y', 1, 0) AS self_flag,
                 if(currency_type = 'TWD', 0, 1) AS is_foreign, row_number() OVER (ORDER BY txn_ts, txn_id) - 1 AS seq
          FROM {VALID_TRANSFERS}))"""

EVENT_LEGS = legs_sql(EVENTS)

NEW_TRANSFERS = valid_transfers_sql(
    f"(SELECT * FROM ({LOADED_LINES}) WHERE status = 'loaded')"
)

EDGE_ATTRIBUTES = (
    f"SELECT txn_id, from_acct, to_acct, t, {_EDGE_FEATURE_COLUMNS} FROM {EVENTS}"
)

EVENT_SEQUENCE = f"SELECT txn_id, seq, seq // 4096 AS train_batch, seq // 65536 AS export_batch FROM {EVENTS}"

ACCOUNT_DICTIONARY = f"""
    SELECT acct, row_number() OVER (ORDER BY acct) - 1 AS node_id FROM (SELECT DISTINCT acct FROM {LEGS})"""

EXTENDED_DICTIONARY = f"""
    SELECT acct, row_number() OVER (ORDER BY is_new, acct) - 1 AS node_id, is_new
    FROM (SELECT acct, bool_and(from_files) AS is_new
          FROM (SELECT acct, false AS from_files FROM {LEGS} UNION SELECT acct, true FROM {legs_sql(NEW_TRANSFERS)})
          GROUP BY acct)"""

TEMPORAL_GRAPH = f"""
    WITH nodes AS ({ACCOUNT_DICTIONARY})
    SELECT seq, txn_id, payer.node_id AS src, payee.node_id AS dst, t, msg
    FROM {EVENTS} JOIN nodes payer ON payer.acct = from_acct JOIN nodes payee ON payee.acct = to_acct"""

LAST_MESSAGES = f"""
    SELECT *, t - previous_t AS time_gap
    FROM (SELECT acct, batch_id, txn_id, t, other AS counterparty, side AS direction,
                 lag(t, 1, 0) OVER (PARTITION BY acct ORDER BY batch_id) AS previous_t
          FROM (FROM {EVENT_LEGS}
                QUALIFY row_number() OVER (PARTITION BY acct, batch_id ORDER BY seq DESC, side) = 1))"""

RECENT_NEIGHBORS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY acct ORDER BY seq, side DESC) AS place FROM {EVENT_LEGS}
    ), wanted AS (
        SELECT acct, batch_id, unnest(range(min(place) - 15, min(place))) AS place FROM numbered GROUP BY acct, batch_id
    )
    SELECT acct, wanted.batch_id, CAST(count(txn_id) AS INT) AS n_neighbors,
           coalesce(list(other ORDER BY place DESC) FILTER (txn_id IS NOT NULL), []) AS neighbors,
           coalesce(list(txn_id ORDER BY place DESC) FILTER (txn_id IS NOT NULL), []) AS txn_ids
    FROM wanted LEFT JOIN numbered USING (acct, place) GROUP BY acct, wanted.batch_id"""

BATCH_SUBGRAPHS = f"""
    SELECT *
    FROM (SELECT batch_id, count(*) AS n_events, min(t) AS min_t, max(t) AS max_t FROM {EVENTS} GROUP BY batch_id)
    JOIN (SELECT batch_id, count(*) AS n_accounts, CAST(sum(n_neighbors) AS BIGINT) AS n_history_edges,
                 CAST(list_unique(list(acct) || flatten(list(neighbors))) AS BIGINT) AS n_nodes
          FROM ({RECENT_NEIGHBORS}) GROUP BY batch_id) USING (batch_id)"""
