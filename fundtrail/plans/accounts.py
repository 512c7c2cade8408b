"""Jobs that compute account features and statistics from valid transfers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import activity, features, flows, fx, labels, training_table
from fundtrail.operators.joins import with_list_flags
from fundtrail.plans.inputs import build_home_currency_features, read_valid_transfers
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources import files, scratch
from fundtrail.sources.tables import read_table
from fundtrail.sources.versions import publish_version


def account_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Write each account's 102 features and alert flag, and return the table with the features packed in an array."""
    feature_table = with_list_flags(
        build_home_currency_features(spark, data_dir, rules),
        is_alert=read_table(spark, data_dir, "alert_accts"),
    )
    with publish_version(spark, out_dir) as version_dir:
        stored = files.write_parquet(
            feature_table, f"{version_dir}/account_features.parquet"
        )
    return training_table.pack_features(stored)


def account_features_as_coded(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Compute the 102 features with the legacy formulas and no currency conversion, for models trained on them."""
    packed = training_table.pack_features(
        features.legacy_features(read_valid_transfers(spark, data_dir), rules)
    )
    return with_list_flags(packed, is_alert=read_table(spark, data_dir, "alert_accts"))


def legacy_feature_changes(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Compare each feature between the legacy and current formulas, to help plan retraining."""
    transfers = read_valid_transfers(spark, data_dir).selectExpr(
        "*", "txn_amt AS given_amt"
    )
    converted = fx.convert_to_home_currency(
        transfers, read_table(spark, data_dir, "fx_rates"), rules
    )
    legacy = training_table.pack_features(
        features.legacy_features(converted, rules, "given_amt", alongside="txn_amt")
    )
    current = training_table.pack_features(
        features.account_features(converted, rules, alongside="given_amt")
    )
    return training_table.compare_features(legacy, current)


def feature_profile_by_class(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Profile features across alerted, safe and unlisted accounts, to identify uninformative ones before training."""
    packed = training_table.pack_features(
        build_home_currency_features(spark, data_dir, rules)
    )
    alerts = read_table(spark, data_dir, "alert_accts")
    safe_accounts = read_table(spark, data_dir, "safe_accts")
    return training_table.profile_by_class(
        labels.with_list_class(packed, alerts, safe_accounts)
    )


def account_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active account with its roles, activity span, and alert, safe and request list flags."""
    return with_list_flags(
        activity.account_activity_spans(read_valid_transfers(spark, data_dir)),
        is_alert=read_table(spark, data_dir, "alert_accts"),
        is_safe=read_table(spark, data_dir, "safe_accts"),
        is_requested=read_table(spark, data_dir, "predict_requests"),
    )


def day_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion of each account's sent and received transfers across days."""
    return features.account_stats(
        read_valid_transfers(spark, data_dir), features.DAY_STATS
    )


def digit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for four digit positions of the amounts that each account sends and receives."""
    return features.account_stats(
        read_valid_transfers(spark, data_dir), *features.DIGIT_STAT_GROUPS
    )


def round_amount_counts(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Count each account's sent and received transfers whose amount is a multiple of 1,000."""
    return features.account_stats(
        read_valid_transfers(spark, data_dir), features.ROUND_AMOUNT_STATS, rules=rules
    )


def flow_stats(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Aggregate log amounts, counts, foreign and own-account transfers and distinct counterparties per side."""
    return features.account_stats(
        read_valid_transfers(spark, data_dir), features.FLOW_STATS, rules=rules
    )


def night_stats(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Compute flow statistics for each account's night transfers, and their share of its activity."""
    return features.night_stats(read_valid_transfers(spark, data_dir), rules)


def large_stats(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Compute flow statistics for each account's large transfers, and count those made late at night."""
    return features.large_stats(read_valid_transfers(spark, data_dir), rules)


def pair_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most frequent payee and payer, with their transfer counts."""
    return activity.top_counterparties(read_valid_transfers(spark, data_dir))


def counterparty_pairs(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Aggregate transfers into one weighted edge per payer-payee pair."""
    return activity.counterparty_pairs(read_valid_transfers(spark, data_dir), rules)


def first_digit_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each payer's leading-digit distribution deviates from that of all transfers."""
    return activity.first_digit_deviation(read_valid_transfers(spark, data_dir))


def alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each account's transfer activity involves alerted counterparties."""
    return activity.alert_exposure(
        read_valid_transfers(spark, data_dir),
        read_table(spark, data_dir, "alert_accts"),
    )


def flow_snapshots(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 30,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Compute point-in-time flow statistics and labels for backtesting without look-ahead bias."""
    alerts = read_table(spark, data_dir, "alert_accts")
    return flows.flow_snapshots(
        read_valid_transfers(spark, data_dir), alerts, period_days, rules
    )


def refresh_flow_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: Iterable[DataFrame] | None = None,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Incrementally merge batches of raw lines, by default all of ``transfer_lines``, into a stored flow table.

    The transfer table is read only for the initial load.
    """
    table = flows.FlowStatsTable(
        spark, out_dir or scratch.new_scratch_path(spark, "flows"), rules
    )
    if table.version is None:
        table.merge(0, read_valid_transfers(spark, data_dir))
    for batch in (
        [read_table(spark, data_dir, "transfer_lines")]
        if deliveries is None
        else deliveries
    ):
        table.merge_files(batch)
    return table.read().selectExpr(
        "acct", *flows.FLOW_SCHEMA, "version > 0 AS in_new_files"
    )
