"""Distribution drift of each behavioral feature between consecutive periods."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fundtrail.functions import clock, literals
from fundtrail.operators import features, training_table
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.ordering import with_running_totals
from fundtrail.settings import RULES, TransferRules

# Features are sums of doubles; rounding stops floating-point error from making equal values distinct.
_DECIMALS = 6


def compute_period_features(
    transfers: DataFrame, period_days: int, rules: TransferRules = RULES
) -> DataFrame:
    """Return ``period_end``, ``acct`` and packed ``features``, computed separately per period in a single pass."""
    period_key = f"struct({clock.period_end(period_days)} AS period_end, {{}} AS acct)"
    keyed = transfers.withColumns(
        {column: expr(period_key.format(column)) for column in ("from_acct", "to_acct")}
    )
    return training_table.pack_features(features.account_features(keyed, rules)).select(
        "acct.*", "features"
    )


def compute_feature_drift(period_features: DataFrame) -> DataFrame:
    """Compare each feature with the nearest earlier period: sample sizes, means and Kolmogorov-Smirnov distance.

    The distance is exact. Equal values are counted before the shuffle, and a feature's distinct values are spread
    over many tasks. The input, from ``compute_period_features``, is read twice, so it should be materialized.
    """
    periods = sorted(
        row.period_end
        for row in period_features.select("period_end").distinct().collect()
    )
    next_map = literals.int_map(dict(pairwise(periods)))
    prev_map = literals.int_map(dict(pairwise(reversed(periods))))
    values = period_features.selectExpr(
        "period_end", "posexplode(features) AS (place, value)"
    )
    # Each value counts toward the current sample (n) of its own period and the baseline sample (m) of the next.
    samples_expr = f"array(struct(period_end, n, 0L m), struct(int({next_map}[period_end]) period_end, 0L n, n m))"
    samples = aggregate(values, values.columns, n="count(*)").selectExpr(
        "place", "value", f"inline({samples_expr})"
    )
    value_counts = aggregate(
        samples.filter(f"{prev_map}[period_end] IS NOT NULL"),
        ["period_end", "place", f"round(value, {_DECIMALS}) AS x"],
        n="sum(n)",
        m="sum(m)",
        total="sum(n * value)",
        previous_total="sum(m * value)",
    )
    drift = aggregate(
        with_running_totals(
            value_counts, ["period_end", "place"], col("x"), ["n", "m"]
        ),
        ["period_end", "place"],
        n_accounts="sum(n)",
        n_previous="sum(m)",
        mean_value="sum(total) / sum(n)",
        mean_previous="sum(previous_total) / sum(m)",
        distance="max(abs((n_before + n) / n_total - (m_before + m) / m_total))",
    )
    previous_end = f"int({prev_map}[period_end]) AS previous_end"
    return drift.selectExpr(
        "period_end",
        training_table.FEATURE_NAME_EXPR,
        previous_end,
        "* EXCEPT (period_end, place)",
    )
