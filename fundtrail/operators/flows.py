"""Incremental flow statistics, merged from partial aggregates instead of recomputed from transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import literals
from fundtrail.functions.metrics import safe_divide
from fundtrail.operators import feed
from fundtrail.operators.features import (
    FLOW_STATS,
    Stat,
    get_feature_schema,
    compute_side_stats,
)
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import broadcast_if_small
from fundtrail.operators.transfers import SIDES, with_derived_columns
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources.scratch import checkpoint
from fundtrail.sources.upserts import UpsertTable, bucket_expr

FLOW_SCHEMA = get_feature_schema(FLOW_STATS)

_PAIR_SCHEMA = {"from_acct": "string", "to_acct": "string"}
_NIGHT_COUNT_STATS = [Stat("night_{}_count", "count_if(is_night)", "bigint")]


def _accumulate_summaries(
    summaries: DataFrame, order_by: str, *sum_columns: str
) -> DataFrame:
    """Compute cumulative statistics over each account's summaries, ordered by ``order_by``.

    Distinct counts are summed, so each counterparty must be counted in its first summary only.
    ``next_<order_by>`` identifies the next summary, and ``sum_columns`` are additional columns to sum.
    """
    window = f"OVER (PARTITION BY acct ORDER BY {order_by})"
    # Centre the sum of squares on the first mean so equal amounts give a standard deviation of exactly 0.
    shifted = summaries.selectExpr(
        "*",
        *(
            f"{s}_amt_mean - first(if({s}_count > 0, {s}_amt_mean, NULL), true) {window} AS {s}_shift"
            for s in SIDES
        ),
    )

    def running_sum(expr: str) -> str:
        return f"sum({expr}) {window}"

    stat_exprs = {name: running_sum(name) for name in [*FLOW_SCHEMA, *sum_columns]}
    for side in SIDES:
        n, shift = f"{side}_count", f"{side}_shift"
        sum_squares = running_sum(
            f"({n} - 1) * pow({side}_amt_std, 2) + {n} * pow({shift}, 2)"
        )
        mean_correction = safe_divide(
            f"pow({running_sum(f'{n} * {shift}')}, 2)", running_sum(n)
        )
        stat_exprs |= {
            f"{side}_amt_mean": safe_divide(
                running_sum(f"{side}_amt_sum"), running_sum(n)
            ),
            f"{side}_amt_std": f"sqrt(greatest(0D, {safe_divide(f'{sum_squares} - {mean_correction}', f'{running_sum(n)} - 1')}))",
            f"{side}_amt_min": f"coalesce(min(if({n} > 0, {side}_amt_min, NULL)) {window}, 0D)",
            f"{side}_amt_max": f"max({side}_amt_max) {window}",
            f"{side}_self_txn_ratio": safe_divide(
                running_sum(f"rint({n} * {side}_self_txn_ratio)"), running_sum(n)
            ),
        }
    return shifted.selectExpr(
        "acct",
        order_by,
        f"lead({order_by}) {window} AS next_{order_by}",
        *(f"{sql} AS {name}" for name, sql in stat_exprs.items()),
    )


def flow_snapshots(
    transfers: DataFrame,
    alerts: DataFrame,
    period_days: int = 30,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Return each account's flow statistics and alert status as of the end of each period.

    Each transfer is aggregated once, in its own period, regardless of how many snapshots include it.
    """
    period_expr = f"ceil(txn_date / {period_days}) * {period_days} AS period"
    enriched = with_derived_columns(transfers, rules).selectExpr("*", period_expr)
    cutoffs = sorted(
        row.period for row in enriched.select("period").distinct().collect()
    )
    first_seen_pairs = aggregate(
        enriched, list(_PAIR_SCHEMA), period="min(period)", n_transfers="count(*)"
    )
    cumulative = _accumulate_summaries(
        compute_side_stats(
            enriched, [FLOW_STATS], first_seen_pairs, ["acct", "period"]
        ),
        "period",
    )
    first_alerts = aggregate(alerts, ["acct"], alert_day="min(alert_day)")
    applicable_cutoffs = f"filter({literals.int_array(cutoffs)}, day -> day >= period AND (day >= next_period) IS NOT TRUE)"
    return (
        cumulative.join(first_alerts, "acct", "left")
        .selectExpr("*", f"explode({applicable_cutoffs}) AS cutoff")
        .selectExpr(
            "int(cutoff) AS cutoff_day",
            "acct",
            *FLOW_SCHEMA,
            "(alert_day <= cutoff) IS TRUE AS is_alert",
        )
    )


class FlowStatsTable(UpsertTable):
    """Per-account flow statistics and night counts, updated incrementally with each delivery.

    The table also logs the payer-payee pairs seen so far, to keep distinct counts exact,
    and the names of merged files. All three are updated in a single commit.
    """

    logs = {"pairs": _PAIR_SCHEMA, "files": feed.FILE_LOG_SCHEMA}
    cells = {"rows": [bucket_expr("acct")], "pairs": [bucket_expr(*_PAIR_SCHEMA)]}

    def __init__(self, spark: SparkSession, root: str, rules: TransferRules = RULES):
        super().__init__(
            spark,
            root,
            ["acct"],
            {"acct": "string", **get_feature_schema(FLOW_STATS, _NIGHT_COUNT_STATS)},
        )
        self.rules = rules

    def merge(
        self, version: int, transfers: DataFrame, file_names: DataFrame | None = None
    ) -> None:
        """Merge valid transfers as ``version``. This is a no-op if that version was already applied."""
        if self.has_applied(version):
            return
        enriched = with_derived_columns(transfers, self.rules)
        pairs = checkpoint(
            aggregate(transfers, list(_PAIR_SCHEMA), n_transfers="count(*)")
        )
        if self.version is None:
            updates = compute_side_stats(
                enriched, [FLOW_STATS, _NIGHT_COUNT_STATS], pairs
            )
        else:
            pairs = checkpoint(self._unseen(pairs))
            updates = self._added_to_stored(
                checkpoint(
                    compute_side_stats(
                        enriched, [FLOW_STATS, _NIGHT_COUNT_STATS], pairs
                    )
                ),
                version,
            )
        file_log = {} if file_names is None else {"files": file_names}
        self.upsert(version, updates, pairs=pairs.select(*_PAIR_SCHEMA), **file_log)

    def merge_files(self, lines: DataFrame) -> None:
        """Merge the valid transfers from a delivery of complete files, skipping files already merged."""
        lines = feed.filter_new_files(lines, self.read_log("files"))
        if not lines.isEmpty():
            transfers = checkpoint(feed.parse_valid_transfers(lines).drop("memo"))
            self.merge(
                self.next_version, transfers, lines.select("file_name").distinct()
            )

    def _unseen(self, pairs: DataFrame) -> DataFrame:
        """Return pairs not yet stored. Stored pairs are prefiltered so a small delivery does not shuffle them."""
        join_keys = list(_PAIR_SCHEMA)
        existing_pairs = self.read_log(
            "pairs", only=broadcast_if_small(pairs.select(*join_keys))
        )
        return pairs.join(existing_pairs, join_keys, "left_anti")

    def _added_to_stored(self, summaries: DataFrame, version: int) -> DataFrame:
        existing = self.read(only=broadcast_if_small(summaries.select("acct")))
        combined = existing.unionByName(
            summaries.selectExpr("*", f"{version}L AS version")
        )
        merged = _accumulate_summaries(
            combined, "version", *get_feature_schema(_NIGHT_COUNT_STATS)
        )
        return merged.filter("next_version IS NULL").drop("version", "next_version")
