"""DuckDB SQL equivalents of the per-account jobs."""

from fundtrail.plans.ingest_sql import VALID_TRANSFERS
from fundtrail.plans.transfers_sql import (
    CONVERTED_TRANSFERS,
    DIGITS,
    FIRST_DIGIT_HISTOGRAM,
    account_in_table,
)

IS_NIGHT = "(hh = 23 OR hh < 6)"
_IS_LARGE = "txn_amt > 30000"
_SIDES = ("send", "recv")
_SUMMARY_AGGREGATES = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def legs_sql(source: str) -> str:
    """Build a subquery that explodes each transfer into a payer row and a payee row."""
    return f"""(
        SELECT *, unnest(['send', 'recv']) AS side, unnest([from_acct, to_acct]) AS acct,
               unnest([to_acct, from_acct]) AS other
        FROM {source})"""


def build_select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"coalesce({expr}, 0) AS {name}" for name, expr in columns.items())


def _flow_columns(prefix: str, amount_suffix: str, predicate: str) -> dict[str, str]:
    columns = {}
    for side in _SIDES:
        filter_clause = f"FILTER (side = '{side}' AND {predicate})"
        for name, agg_func in {"sum": "sum", **_SUMMARY_AGGREGATES}.items():
            columns[f"{prefix}{side}{amount_suffix}_{name}"] = (
                f"{agg_func}(ln(1 + txn_amt)) {filter_clause}"
            )
        columns[f"{prefix}{side}_count"] = f"count(*) {filter_clause}"
        columns[f"{prefix}{side}_foreign_count"] = (
            f"count(if(currency_type = 'TWD', NULL, 1)) {filter_clause}"
        )
        columns[f"{prefix}{side}_self_txn_ratio"] = (
            f"avg(if(is_self_txn = 'Y', 1, 0)) {filter_clause}"
        )
        columns[f"{prefix}{side}_acct_nunique"] = (
            f"count(DISTINCT other) {filter_clause}"
        )
    return columns


LEGS = legs_sql(VALID_TRANSFERS)
FLOW_COLUMNS = _flow_columns("", "_amt", "true")
NIGHT_RATIO_COLUMNS = {"night_txn_ratio": f"count(*) FILTER {IS_NIGHT} / count(*)"}
_DAY_COLUMNS = {
    f"daily_{side}_std": f"stddev_samp(txn_date) FILTER (side = '{side}')"
    for side in _SIDES
}
_DIGIT_COLUMNS = {
    f"{side}_amt_{position}_digit_{name}": f"{agg_func}({digit_expr}) FILTER (side = '{side}')"
    for position, digit_expr in DIGITS.items()
    for side in _SIDES
    for name, agg_func in {**_SUMMARY_AGGREGATES, "count": "count"}.items()
}
_ROUND_COLUMNS = {
    f"{side}_amt_round_count": f"count(*) FILTER (side = '{side}' AND txn_amt % 1000 = 0)"
    for side in _SIDES
}
_NIGHT_COLUMNS = _flow_columns("night_", "", IS_NIGHT)
_LARGE_COLUMNS = _flow_columns("large_", "", _IS_LARGE)
_LARGE_NIGHT_COLUMNS = {
    "large_txn_night_count": f"count(*) FILTER ({_IS_LARGE} AND (hh >= 22 OR hh < 6))",
    "large_txn_night_ratio": f"avg(if(hh >= 22 OR hh < 6, 1, 0)) FILTER ({_IS_LARGE})",
}
_TOP_PAIRS = " + ".join(
    f"coalesce(max(pair_size) FILTER (side = '{side}'), 0)" for side in _SIDES
)
_FEATURE_COLUMNS = {
    **_DAY_COLUMNS,
    **_DIGIT_COLUMNS,
    **_ROUND_COLUMNS,
    **FLOW_COLUMNS,
    **_NIGHT_COLUMNS,
    **_LARGE_COLUMNS,
    **NIGHT_RATIO_COLUMNS,
    **_LARGE_NIGHT_COLUMNS,
    "acct_count_max": _TOP_PAIRS,
}


def _legacy_formula(name: str) -> str:
    if name.endswith("acct_nunique"):
        return _FEATURE_COLUMNS[name.removeprefix("night_").removeprefix("large_")]
    if name.startswith("large_"):
        return "0"
    if name == "night_txn_ratio":
        return f"sum(ln(1 + txn_amt)) FILTER {IS_NIGHT} / count(*)"
    return _FEATURE_COLUMNS[name.replace("foreign_count", "count")]


def _feature_table_sql(source: str, feature_exprs: list[str]) -> str:
    return f"""
        SELECT acct, [{", ".join(f"CAST(coalesce({expr}, 0) AS DOUBLE)" for expr in feature_exprs)}] AS features,
               {account_in_table("acct", "alert_accts")} AS is_alert
        FROM (SELECT *, count(*) OVER (PARTITION BY acct, side, other) AS pair_size FROM {legs_sql(source)})
        GROUP BY acct"""


def account_features_sql(source: str) -> str:
    return _feature_table_sql(source, list(_FEATURE_COLUMNS.values()))


def per_account_sql(columns: dict[str, str]) -> str:
    return f"SELECT acct, {build_select_list(columns)} FROM {LEGS} GROUP BY acct"


DAY_DISPERSION = per_account_sql(_DAY_COLUMNS)
DIGIT_PROFILE = per_account_sql(_DIGIT_COLUMNS)
ROUND_AMOUNT_COUNTS = per_account_sql(_ROUND_COLUMNS)
FLOW_STATS = per_account_sql(FLOW_COLUMNS)
NIGHT_STATS = per_account_sql(_NIGHT_COLUMNS | NIGHT_RATIO_COLUMNS)
LARGE_STATS = per_account_sql(_LARGE_COLUMNS | _LARGE_NIGHT_COLUMNS)
ACCOUNT_FEATURES = account_features_sql(
    f"(SELECT * REPLACE (amt_twd AS txn_amt) FROM {CONVERTED_TRANSFERS})"
)
LEGACY_FEATURES = _feature_table_sql(
    VALID_TRANSFERS, [_legacy_formula(name) for name in _FEATURE_COLUMNS]
)

LEGACY_FEATURE_CHANGES = f"""
    SELECT feature, count(*) AS n_accounts, count(*) FILTER (abs(b - a) > 1e-9 * (1 + abs(a))) AS n_changed,
           avg(b - a) AS mean_change, max(abs(b - a)) AS max_abs_change
    FROM (SELECT unnest({list(_FEATURE_COLUMNS)}) AS feature, unnest(legacy.features) AS a, unnest(today.features) AS b
          FROM ({LEGACY_FEATURES}) legacy JOIN ({ACCOUNT_FEATURES}) today USING (acct))
    GROUP BY feature"""

LIST_CLASS = f"""CASE WHEN {account_in_table("acct", "alert_accts")} THEN 'alert'
    WHEN {account_in_table("acct", "safe_accts")} THEN 'safe' ELSE 'unlisted' END"""

FEATURE_PROFILE_BY_CLASS = f"""
    SELECT list_class, feature, count(*) AS n_accounts, avg(value) AS mean_value,
           coalesce(stddev_samp(value), 0) AS std_value, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT {LIST_CLASS} AS list_class, unnest({list(_FEATURE_COLUMNS)}) AS feature, unnest(features) AS value
          FROM ({ACCOUNT_FEATURES}))
    GROUP BY list_class, feature"""

ACCOUNT_UNIVERSE = f"""
    SELECT acct, bool_or(side = 'send') AS sends, bool_or(side = 'recv') AS receives,
           min(txn_date) AS first_day, max(txn_date) AS last_day, {account_in_table("acct", "alert_accts")} AS is_alert,
           {account_in_table("acct", "safe_accts")} AS is_safe, {account_in_table("acct", "predict_requests")} AS is_requested
    FROM {LEGS} GROUP BY acct"""

PAIR_CONCENTRATION = f"""
    SELECT acct, first(other ORDER BY n DESC, other) FILTER (side = 'send') AS top_payee,
           coalesce(max(n) FILTER (side = 'send'), 0) AS top_payee_count,
           first(other ORDER BY n DESC, other) FILTER (side = 'recv') AS top_payer,
           coalesce(max(n) FILTER (side = 'recv'), 0) AS top_payer_count,
           top_payee_count + top_payer_count AS acct_count_max
    FROM (SELECT acct, side, other, count(*) AS n FROM {LEGS} GROUP BY ALL) GROUP BY acct"""

COUNTERPARTY_PAIRS = f"""
    WITH pairs AS (
        SELECT from_acct, to_acct, count(*) AS n_transfers, count(*) FILTER {IS_NIGHT} AS n_night,
               count(*) FILTER ({_IS_LARGE}) AS n_large, sum(ln(1 + txn_amt)) AS log_amt_sum,
               min(txn_date) AS first_day, max(txn_date) AS last_day
        FROM {VALID_TRANSFERS} GROUP BY from_acct, to_acct
    )
    SELECT p.*, coalesce(back.n_transfers, 0) AS n_reverse
    FROM pairs p LEFT JOIN pairs back ON back.from_acct = p.to_acct AND back.to_acct = p.from_acct"""

FLOW_SNAPSHOTS = f"""
    SELECT s.*, EXISTS (FROM alert_accts a WHERE a.acct = s.acct AND a.alert_day <= s.cutoff_day) AS is_alert
    FROM (SELECT cutoff_day, acct, {build_select_list(FLOW_COLUMNS)}
          FROM {LEGS} JOIN (SELECT DISTINCT CAST(ceil(txn_date / 30) * 30 AS INT) AS cutoff_day FROM {VALID_TRANSFERS})
            ON txn_date <= cutoff_day
          GROUP BY cutoff_day, acct) s"""

# The sum of (observed - expected)^2 / expected equals the sum of observed^2 / expected, minus n.
FIRST_DIGIT_DEVIATION = f"""
    SELECT acct, CAST(sum(observed) AS BIGINT) AS n_transfers,
           sum(observed * observed / share) / sum(observed) - sum(observed) AS chi_square
    FROM (SELECT from_acct AS acct, {DIGITS["first"]} AS first_digit, count(*) AS observed
          FROM {VALID_TRANSFERS} GROUP BY ALL)
    JOIN ({FIRST_DIGIT_HISTOGRAM}) USING (first_digit)
    GROUP BY acct"""

ALERT_EXPOSURE = f"""
    SELECT acct, count(*) FILTER (alerted AND side = 'send') AS sent_to_alert,
           count(*) FILTER (alerted AND side = 'recv') AS recv_from_alert,
           count(DISTINCT other) FILTER (alerted) AS alert_counterparties, avg(if(alerted, 1, 0)) AS alert_share
    FROM (SELECT *, {account_in_table("other", "alert_accts")} AS alerted FROM {LEGS} WHERE acct != other) GROUP BY acct"""
