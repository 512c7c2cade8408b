"""Persisted tables that are updated incrementally from micro-batches of valid transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import activity, fx
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import broadcast_if_small
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources.scratch import checkpoint
from fundtrail.sources.upserts import ChangeLog, UpsertTable, bucket_expr


class DailyActivity(UpsertTable):
    """Daily counts per account. A late-arriving transfer updates the counts for its transaction date."""

    cells = {"rows": ["txn_date", bucket_expr("acct")]}

    def __init__(self, spark: SparkSession, root: str, rules: TransferRules = RULES):
        count_schema = dict.fromkeys(activity.DAILY_COUNTS, "bigint")
        super().__init__(
            spark,
            root,
            ["acct", "txn_date"],
            {"acct": "string", "txn_date": "int", **count_schema},
        )
        self.rules = rules

    def merge(self, version: int, transfers_df: DataFrame) -> None:
        if self.has_applied(version):
            return
        daily_df = activity.daily_activity(transfers_df, self.rules)
        if self.version is not None:
            incoming_df = checkpoint(daily_df)
            existing_df = self.read(
                only=broadcast_if_small(incoming_df.select(*self.keys))
            )
            sum_exprs = {name: f"sum({name})" for name in activity.DAILY_COUNTS}
            daily_df = aggregate(
                existing_df.drop("version").unionByName(incoming_df),
                self.keys,
                **sum_exprs,
            )
        self.upsert(version, daily_df)


class AlertNotices:
    """One notification per transfer involving an alerted account. Alerts and rates are static lookup tables."""

    _NOTICE = {
        "txn_id": "bigint",
        "from_acct": "string",
        "to_acct": "string",
        "alerted_side": "string",
        "first_alert_day": "int",
        "after_alert": "boolean",
        "amt_twd": "double",
    }

    def __init__(
        self,
        root: str,
        alerts_df: DataFrame,
        rates_df: DataFrame,
        rules: TransferRules = RULES,
    ):
        self.deliveries = ChangeLog(
            alerts_df.sparkSession, root, {"notices": self._NOTICE}
        )
        self.alerts = activity.build_alert_lookup(alerts_df)
        self.rates = fx.build_rate_lookup(rates_df, rules)
        self.rules = rules

    def merge(self, version: int, transfers_df: DataFrame) -> None:
        if self.deliveries.has_applied(version):
            return
        notices_df = activity.alert_notifications(
            fx.with_converted_amount(transfers_df, self.rates, self.rules), self.alerts
        )
        self.deliveries.append(version, notices=notices_df)

    def read(self) -> DataFrame:
        return self.deliveries.read_log("notices")
