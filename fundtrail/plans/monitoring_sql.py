"""DuckDB SQL for measuring feature drift between periods."""

from fundtrail.operators.features import FEATURE_SCHEMA
from fundtrail.plans.accounts_sql import account_features_sql
from fundtrail.plans.transfers_sql import CONVERTED_TRANSFERS

# Prefix account IDs with the period so that features are aggregated per account and period.
_PERIOD_PREFIX = "CAST(ceil(txn_date / 30) * 30 AS INT) || ' '"
_TRANSFERS_BY_PERIOD = f"""(
    SELECT * REPLACE (amt_twd AS txn_amt, {_PERIOD_PREFIX} || from_acct AS from_acct, {_PERIOD_PREFIX} || to_acct AS to_acct)
    FROM {CONVERTED_TRANSFERS})"""

FEATURE_DRIFT = f"""
    WITH observed AS (
        SELECT CAST(split_part(acct, ' ', 1) AS INT) AS period, unnest({list(FEATURE_SCHEMA)}) AS feature,
               unnest(features) AS value
        FROM ({account_features_sql(_TRANSFERS_BY_PERIOD)})
    ), pairs AS (
        SELECT period AS period_end, lag(period) OVER (ORDER BY period) AS previous_end
        FROM (SELECT DISTINCT period FROM observed) QUALIFY previous_end IS NOT NULL
    ), compared AS (
        SELECT *, period = period_end AS is_now,
               sum(is_now::INT) OVER so_far / sum(is_now::INT) OVER whole
               - sum(1 - is_now::INT) OVER so_far / sum(1 - is_now::INT) OVER whole AS gap
        FROM observed JOIN pairs ON period IN (period_end, previous_end)
        WINDOW whole AS (PARTITION BY period_end, feature),
               so_far AS (PARTITION BY period_end, feature ORDER BY round(value, 6))
    )
    SELECT period_end, feature, previous_end, count(*) FILTER (is_now) AS n_accounts,
           count(*) FILTER (NOT is_now) AS n_previous, avg(value) FILTER (is_now) AS mean_value,
           avg(value) FILTER (NOT is_now) AS mean_previous, max(abs(gap)) AS distance
    FROM compared GROUP BY ALL"""
