"""DuckDB queries for the final output tables of the streaming jobs."""

from fundtrail.plans.accounts_sql import (
    FLOW_COLUMNS,
    LEGS,
    IS_NIGHT,
    NIGHT_RATIO_COLUMNS,
    per_account_sql,
)
from fundtrail.plans.temporal_graph_sql import EVENT_LEGS
from fundtrail.plans.transfers_sql import CONVERTED_TRANSFERS

LATEST_INTERACTIONS = f"""
    SELECT acct, CAST(row_number() OVER (PARTITION BY acct ORDER BY seq DESC, side) AS INT) AS recency,
           other AS neighbor, txn_id, side AS direction, t
    FROM {EVENT_LEGS} QUALIFY recency <= 15"""

FLOW_STATS_WITH_NIGHT_SHARE = per_account_sql(FLOW_COLUMNS | NIGHT_RATIO_COLUMNS)

DAILY_ACCOUNT_ACTIVITY = f"""
    SELECT acct, txn_date, count(*) FILTER (side = 'send') AS n_sent, count(*) FILTER (side = 'recv') AS n_received,
           count(*) FILTER {IS_NIGHT} AS n_night, count(*) FILTER (txn_amt % 1000 = 0) AS n_round,
           count(*) FILTER (txn_amt > 30000) AS n_large,
           count(*) FILTER (currency_type IS DISTINCT FROM 'TWD') AS n_foreign
    FROM {LEGS} GROUP BY acct, txn_date"""

ALERT_CONTACTS = f"""
    WITH alerts AS (SELECT acct, min(alert_day) AS alert_day FROM alert_accts GROUP BY acct)
    SELECT txn_id, from_acct, to_acct,
           CASE WHEN payee.acct IS NULL THEN 'from' WHEN payer.acct IS NULL THEN 'to' ELSE 'both' END AS alerted_side,
           least(payer.alert_day, payee.alert_day) AS first_alert_day,
           coalesce(txn_date > first_alert_day, false) AS after_alert, amt_twd
    FROM {CONVERTED_TRANSFERS} LEFT JOIN alerts payer ON payer.acct = from_acct
    LEFT JOIN alerts payee ON payee.acct = to_acct
    WHERE payer.acct IS NOT NULL OR payee.acct IS NOT NULL"""
