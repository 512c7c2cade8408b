"""Transfer-level jobs: time features, amount digits and conversion to the home currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import activity, fx, transfers
from fundtrail.plans.inputs import read_valid_transfers
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources.tables import read_table


def enrich_transfers(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Derive each transfer's calendar fields, log amount, and night, round, large, foreign and self-transfer flags."""
    return transfers.enrich(read_table(spark, data_dir, "transfers"), rules)


def amount_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first, second, third and last digit of each transfer's formatted amount."""
    return transfers.extract_amount_digits(read_table(spark, data_dir, "transfers"))


def first_digit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid transfers by the leading digit of their amount."""
    return activity.first_digit_histogram(read_valid_transfers(spark, data_dir))


def fx_forward_rates(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return the home-currency rate for each foreign currency and day in use, with the dates of its closing rates."""
    return fx.get_transfer_rates(
        read_valid_transfers(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
        rules,
    )


def _convert_transfers(
    spark: SparkSession, data_dir: str, rules: TransferRules
) -> DataFrame:
    rates = fx.build_rate_lookup(read_table(spark, data_dir, "fx_rates"), rules)
    return fx.with_converted_amount(read_valid_transfers(spark, data_dir), rates, rules)


def fx_normalize(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Convert each valid transfer's amount to the home currency, or null if no rate is available."""
    return _convert_transfers(spark, data_dir, rules).select(
        "txn_id", "currency_type", "txn_amt", "rate", "amt_twd"
    )


def daily_currency_volume(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Sum original and converted amounts by day and currency, and count transfers with no rate."""
    return fx.daily_volume(_convert_transfers(spark, data_dir, rules), rules)


def large_night_transfers(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return large late-night transfers for review, flagging payers and payees on the alert list."""
    alerts = activity.build_alert_lookup(read_table(spark, data_dir, "alert_accts"))
    return activity.large_night_transfers(
        _convert_transfers(spark, data_dir, rules), alerts, rules
    )
