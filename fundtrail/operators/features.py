"""Behavioral features per account.

Any subset of features costs the same two aggregations: one over the transfer legs, and one over
payer-payee pairs for the statistics that need distinct counterparties. Both use map-side partial
aggregation, so hub accounts cause no skew. The aggregation buffers of all 102 features are larger than
the few legs of most accounts, so for the full set a large table is repartitioned by account instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundtrail.functions.amounts import DIGIT_POSITIONS
from fundtrail.functions.metrics import safe_divide
from fundtrail.operators.gathering import AccountPartitioner
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.transfers import (
    SIDES,
    explode_legs,
    with_amount_columns,
    with_flags,
    with_derived_columns,
)
from fundtrail.settings import RULES, TransferRules


class Stat(NamedTuple):
    """An aggregate over an account's 'legs' or 'pairs', computed per side; the side replaces ``{}`` in its name."""

    name: str
    sql: str
    kind: str = "double"
    source: str = "legs"

    @property
    def field(self) -> str:
        return self.name.format("side")


# Statistics with adjacent output columns: all sending-side columns first, then all receiving-side columns.
FeatureGroup = Sequence[Stat]


def _build_digit_group(position: str) -> FeatureGroup:
    """Build one digit's statistics. Digits are small integers, so plain sums give an exact stddev in fewer columns."""
    prefix = f"{{}}_amt_{position}_digit"
    digit = f"{position}_digit"
    n = f"double(count({digit}))"
    total = f"double(sum({digit}))"
    sum_squares = f"sum({digit} * {digit})"
    variance = safe_divide(
        f"{n} * {sum_squares} - {total} * {total}", f"{n} * greatest({n} - 1, 0)"
    )
    return [
        Stat(f"{prefix}_mean", safe_divide(total, n)),
        Stat(f"{prefix}_std", f"sqrt({variance})"),
        Stat(f"{prefix}_min", f"min({digit})", "int"),
        Stat(f"{prefix}_max", f"max({digit})", "int"),
        Stat(f"{prefix}_count", f"count({digit})", "bigint"),
    ]


def _build_flow_group(
    prefix: str, amount_prefix: str, predicate: str, pair_count_col: str
) -> FeatureGroup:
    filter_sql = f"FILTER (WHERE {predicate})"
    return [
        Stat(f"{amount_prefix}_sum", f"sum(log_amt) {filter_sql}"),
        Stat(
            f"{amount_prefix}_mean",
            safe_divide(f"sum(log_amt) {filter_sql}", f"count(log_amt) {filter_sql}"),
        ),
        Stat(f"{amount_prefix}_std", f"stddev_samp(log_amt) {filter_sql}"),
        Stat(f"{amount_prefix}_min", f"min(log_amt) {filter_sql}"),
        Stat(f"{amount_prefix}_max", f"max(log_amt) {filter_sql}"),
        Stat(f"{prefix}_count", f"count(*) {filter_sql}", "bigint"),
        Stat(f"{prefix}_foreign_count", f"count_if(is_foreign) {filter_sql}", "bigint"),
        Stat(
            f"{prefix}_self_txn_ratio",
            safe_divide(f"sum(self_flag) {filter_sql}", f"count(*) {filter_sql}"),
        ),
        Stat(
            f"{prefix}_acct_nunique",
            f"count_if({pair_count_col} > 0)",
            "bigint",
            source="pairs",
        ),
    ]


DAY_STATS = [Stat("daily_{}_std", "stddev_samp(txn_date)")]
DIGIT_STAT_GROUPS = [_build_digit_group(position) for position in DIGIT_POSITIONS]
ROUND_AMOUNT_STATS = [Stat("{}_amt_round_count", "count_if(is_round)", "bigint")]
FLOW_STATS = _build_flow_group("{}", "{}_amt", "true", "n_transfers")
NIGHT_STATS = _build_flow_group("night_{}", "night_{}", "is_night", "n_night")
LARGE_STATS = _build_flow_group("large_{}", "large_{}", "is_large", "n_large")
_PER_SIDE_GROUPS = [
    DAY_STATS,
    *DIGIT_STAT_GROUPS,
    ROUND_AMOUNT_STATS,
    FLOW_STATS,
    NIGHT_STATS,
    LARGE_STATS,
]

_COUNT_STATS = [Stat("{}_count", "count(*)", "bigint")]
_LARGE_NIGHT_STATS = [Stat("{}_large_night", "count_if(is_large_night)", "bigint")]
_TOP_PAIR_STATS = [Stat("{}_top_pair", "max(n_transfers)", "bigint", source="pairs")]

# Features that combine an account's sending and receiving sides.
_NIGHT_RATIO_STATS = [
    Stat(
        "night_txn_ratio",
        safe_divide("night_send_count + night_recv_count", "send_count + recv_count"),
    )
]
_LARGE_NIGHT_RATIO_STATS = [
    Stat("large_txn_night_count", "send_large_night + recv_large_night", "bigint"),
    Stat(
        "large_txn_night_ratio",
        safe_divide(
            "send_large_night + recv_large_night", "large_send_count + large_recv_count"
        ),
    ),
]
_COMBINED_STATS = [
    *_NIGHT_RATIO_STATS,
    *_LARGE_NIGHT_RATIO_STATS,
    Stat("acct_count_max", "send_top_pair + recv_top_pair", "bigint"),
]


def get_feature_schema(*groups: FeatureGroup) -> dict[str, str]:
    """Return the column names and types of the feature groups, in order."""
    return {
        stat.name.format(side): stat.kind
        for group in groups
        for side in SIDES
        for stat in group
    }


def _to_select_exprs(stats: FeatureGroup) -> list[str]:
    return [f"{stat.sql} AS {stat.name}" for stat in stats]


# The 102 features in model input order.
FEATURE_SCHEMA = get_feature_schema(*_PER_SIDE_GROUPS, _COMBINED_STATS)

NIGHT_RATIO_EXPR = _to_select_exprs(_NIGHT_RATIO_STATS)[0]

_PAIR_COUNT_EXPRS = {
    "n_transfers": "count(*)",
    "n_night": "count_if(is_night)",
    "n_large": "count_if(is_large)",
}
# Flags packed into two bits each for the shuffle (3 encodes null). Other derived columns are computed from the amount.
_FLAG_SCHEMA = {
    "self_flag": "int",
    **dict.fromkeys(
        ("is_night", "in_late_hours", "is_foreign", "is_received"), "boolean"
    ),
}


def count_transfers_per_pair(enriched: DataFrame) -> DataFrame:
    """Count transfers per payer-payee pair. Expects the output of ``with_derived_columns``."""
    return aggregate(enriched, ["from_acct", "to_acct"], **_PAIR_COUNT_EXPRS)


def compute_side_stats(
    enriched: DataFrame,
    groups: Sequence[FeatureGroup],
    pairs: DataFrame | None = None,
    keys: Sequence[str] = ("acct",),
) -> DataFrame:
    """Compute the feature groups for every account, filling undefined values with 0.

    Pair statistics are computed from ``pairs``, which defaults to all pairs in the transfers.
    """
    sources = {
        "legs": enriched,
        "pairs": count_transfers_per_pair(enriched) if pairs is None else pairs,
    }
    # Grouping by side first halves the column count, which keeps the aggregation over all legs in whole-stage codegen.
    per_side = (
        aggregate(explode_legs(sources[source]), [*keys, "side"], **{source: sql})
        for source, sql in _struct_exprs_by_source(groups).items()
    )
    return _pivot_sides(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), per_side),
        groups,
        keys,
    )


def _struct_exprs_by_source(groups: Sequence[FeatureGroup]) -> dict[str, str]:
    """Map each source used by the feature groups to one struct expression holding all its statistics."""
    fields: dict[str, list[str]] = {}
    for stat in (stat for group in groups for stat in group):
        fields.setdefault(stat.source, []).append(f"{stat.sql} AS {stat.field}")
    return {source: f"struct({', '.join(stats)})" for source, stats in fields.items()}


def _pivot_sides(
    per_side: DataFrame, groups: Sequence[FeatureGroup], keys: Sequence[str]
) -> DataFrame:
    pivot_exprs = {
        f"{side}_{source}": f"first({source}, true) FILTER (WHERE side = '{side}')"
        for side in SIDES
        for source in _struct_exprs_by_source(groups)
    }
    columns = (
        f"coalesce({side}_{stat.source}.{stat.field}, 0) AS {stat.name.format(side)}"
        for group in groups
        for side in SIDES
        for stat in group
    )
    return aggregate(per_side, keys, **pivot_exprs).selectExpr(*keys, *columns)


def _repartition_non_hub_legs(
    flagged: DataFrame,
    partitioner: AccountPartitioner,
    rules: TransferRules,
    amount_col: str,
    alongside: str | None,
) -> DataFrame:
    """Repartition non-hub legs by account, shuffling only columns that cannot be derived, then derive the rest."""
    shifts = {name: 2 * index for index, name in enumerate(_FLAG_SCHEMA)}
    packed = " | ".join(
        f"shiftleft(coalesce(int({name}), 3), {shift})"
        for name, shift in shifts.items()
    )
    unpacked = (
        f"{dtype}(nullif(shiftright(packed, {shifts[name]}) & 3, 3)) AS {name}"
        for name, dtype in _FLAG_SCHEMA.items()
    )
    legs = explode_legs(flagged).selectExpr("*", "side = 'recv' AS is_received")
    payload_expr, amount_expr = amount_col, "carried"
    if alongside:
        # Spark does not prune array elements, so both amounts get identical shuffles and the exchange is reused.
        amount_cols = sorted([amount_col, alongside])
        payload_expr = f"array({', '.join(amount_cols)})"
        amount_expr = f"carried[{amount_cols.index(amount_col)}]"
    projected = legs.selectExpr(
        "acct",
        "counterparty",
        "txn_date",
        f"{packed} AS packed",
        f"{payload_expr} AS carried",
    )
    repartitioned = partitioner.ordinary(projected).selectExpr(
        "*", f"{amount_expr} AS txn_amt", *unpacked
    )
    return with_amount_columns(
        repartitioned.selectExpr("*", "if(is_received, 'recv', 'send') AS side"), rules
    )


def _compute_wide_stats(
    transfers: DataFrame,
    groups: Sequence[FeatureGroup],
    rules: TransferRules,
    amount_col: str,
    alongside: str | None,
) -> DataFrame:
    """Like ``compute_side_stats``, for many groups. Large tables pre-aggregate only hub legs before the shuffle."""
    enriched = with_derived_columns(
        transfers.withColumn("txn_amt", transfers[amount_col]), rules
    )
    partitioner = AccountPartitioner(explode_legs(enriched))
    if not partitioner.pays:
        return compute_side_stats(enriched, groups)
    non_hub_legs = _repartition_non_hub_legs(
        with_flags(transfers, rules), partitioner, rules, amount_col, alongside
    )
    # One leg of each pair holds the pair's counts, so a single aggregation covers both leg and pair statistics.
    pair_window = "PARTITION BY acct, side, counterparty ORDER BY txn_date, txn_amt"
    unbounded_window = (
        f"{pair_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    count_exprs = (
        f"if(row_number() OVER ({pair_window}) = 1, {sql} OVER ({unbounded_window}), 0) AS {name}"
        for name, sql in _PAIR_COUNT_EXPRS.items()
    )
    per_side = aggregate(
        non_hub_legs.selectExpr("*", *count_exprs),
        ["acct", "side"],
        **_struct_exprs_by_source(groups),
    )
    non_hub_stats = _pivot_sides(per_side, groups, ["acct"])
    if not partitioner.hubs:
        return non_hub_stats
    hub_transfers = enriched.filter(
        f"{partitioner.is_hub('from_acct')} OR {partitioner.is_hub('to_acct')}"
    )
    # A union of co-partitioned inputs preserves the partitioning, so later joins on account avoid a reshuffle.
    return non_hub_stats.union(
        compute_side_stats(hub_transfers, groups)
        .filter(partitioner.is_hub())
        .repartition(partitioner.tasks, "acct")
    )


def account_stats(
    transfers: DataFrame, *groups: FeatureGroup, rules: TransferRules = RULES
) -> DataFrame:
    """Compute the given feature groups from valid transfers."""
    return compute_side_stats(with_derived_columns(transfers, rules), groups)


def night_stats(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Compute the night features and the share of each account's transfers that occur at night."""
    stats = account_stats(transfers, NIGHT_STATS, _COUNT_STATS, rules=rules)
    return stats.selectExpr("acct", *get_feature_schema(NIGHT_STATS), NIGHT_RATIO_EXPR)


def large_stats(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Compute the large-transfer features and the count and share of large transfers that occur late at night."""
    stats = account_stats(transfers, LARGE_STATS, _LARGE_NIGHT_STATS, rules=rules)
    return stats.selectExpr(
        "acct",
        *get_feature_schema(LARGE_STATS),
        *_to_select_exprs(_LARGE_NIGHT_RATIO_STATS),
    )


def account_features(
    transfers: DataFrame,
    rules: TransferRules = RULES,
    amount_col: str = "txn_amt",
    alongside: str | None = None,
) -> DataFrame:
    """Return ``acct`` and all 102 features for ``amount_col``. Null amounts are excluded from amount statistics only.

    Two calls on the same transfers share one shuffle of the legs if each passes the other's column as ``alongside``.
    """
    stats = _compute_wide_stats(
        transfers,
        [*_PER_SIDE_GROUPS, _LARGE_NIGHT_STATS, _TOP_PAIR_STATS],
        rules,
        amount_col,
        alongside,
    )
    return stats.selectExpr("*", *_to_select_exprs(_COMBINED_STATS)).drop(
        *get_feature_schema(_LARGE_NIGHT_STATS, _TOP_PAIR_STATS)
    )


def legacy_features(
    transfers: DataFrame,
    rules: TransferRules = RULES,
    amount_col: str = "txn_amt",
    alongside: str | None = None,
) -> DataFrame:
    """Compute the 102 features using the formulas that older models were trained on.

    No transfer counts as large, every transfer counts as foreign, the distinct counts ignore their
    filter, and the night ratio divides a sum of log amounts by a count.
    """
    overrides = {
        name: f"CAST(0 AS {dtype})"
        for name, dtype in FEATURE_SCHEMA.items()
        if name.startswith("large_")
    }
    for side in SIDES:
        overrides[f"{side}_foreign_count"] = f"{side}_count"
        overrides[f"night_{side}_foreign_count"] = f"night_{side}_count"
        overrides[f"night_{side}_acct_nunique"] = f"{side}_acct_nunique"
        overrides[f"large_{side}_acct_nunique"] = f"{side}_acct_nunique"
    overrides["night_txn_ratio"] = safe_divide(
        "night_send_sum + night_recv_sum", "send_count + recv_count"
    )
    columns = (f"{overrides.get(name, name)} AS {name}" for name in FEATURE_SCHEMA)
    return account_features(transfers, rules, amount_col, alongside).selectExpr(
        "acct", *columns
    )
