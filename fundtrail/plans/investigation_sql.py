"""DuckDB SQL equivalents of the investigation jobs that produce exact results."""

from fundtrail.plans.accounts_sql import LEGS, IS_NIGHT
from fundtrail.plans.ingest_sql import VALID_TRANSFERS
from fundtrail.plans.score_log_sql import SCORES
from fundtrail.plans.transfers_sql import account_in_table

REVIEW_QUEUE = f"""
    SELECT CAST(row_number() OVER (ORDER BY score DESC, n_transfers DESC, acct) AS INT) AS queue_pos, *
    FROM (SELECT acct, score, count(txn_id) AS n_transfers, count(*) FILTER {IS_NIGHT} AS n_night
          FROM (FROM {SCORES} QUALIFY rank() OVER (ORDER BY run_id DESC, round_no DESC) = 1)
          LEFT JOIN {LEGS} USING (acct)
          WHERE NOT positive AND NOT {account_in_table("acct", "safe_accts")} GROUP BY acct, score)
    QUALIFY queue_pos <= 100"""

# The recursive CTE tracks the earliest arrival time per account and hop count.
FUNDS_REACH = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT from_acct, to_acct, txn_ts FROM {VALID_TRANSFERS}
        WHERE from_acct != to_acct AND NOT {account_in_table("to_acct", "alert_accts")}
    ), chains AS (
        SELECT to_acct AS acct, 1 AS hops, min(txn_ts) AS arrival FROM edges
        WHERE {account_in_table("from_acct", "alert_accts")} GROUP BY to_acct
        UNION ALL
        SELECT to_acct, hops + 1, min(txn_ts) FROM chains JOIN edges ON from_acct = acct AND txn_ts > arrival
        GROUP BY to_acct, hops
    )
    SELECT acct, min(hops) AS hops, min(arrival) AS first_reached FROM chains GROUP BY acct"""
