"""Input DataFrames built from a data directory and shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import features, fx, graph, labels, training_table
from fundtrail.operators.ordering import NumberedRows
from fundtrail.operators.transfers import filter_valid
from fundtrail.settings import GRAPH, RULES, GraphSettings, TransferRules
from fundtrail.sources.tables import read_embeddings, read_table


def read_valid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(read_table(spark, data_dir, "transfers"))


def read_account_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the alert list and the safe list."""
    return read_table(spark, data_dir, "alert_accts"), read_table(
        spark, data_dir, "safe_accts"
    )


def read_events(
    spark: SparkSession, data_dir: str, settings: GraphSettings, *columns: str
) -> DataFrame:
    """Read events pruned to the sort keys and ``columns``, since sequencing materializes every column."""
    return graph.build_events(
        read_valid_transfers(spark, data_dir), graph=settings
    ).select("txn_id", "instant", *columns)


def read_sequenced_events(
    spark: SparkSession,
    data_dir: str,
    settings: GraphSettings,
    rules: TransferRules = RULES,
) -> NumberedRows:
    """Read the event columns used by the graph network and assign chronological sequence numbers."""
    return graph.assign_sequence_numbers(
        graph.build_events(read_valid_transfers(spark, data_dir), rules, settings).drop(
            "txn_date"
        )
    )


def read_weekly_events(
    spark: SparkSession, data_dir: str, settings: GraphSettings
) -> DataFrame:
    return graph.assign_weekly_batches(
        graph.build_events(read_valid_transfers(spark, data_dir), graph=settings)
    )


def build_home_currency_features(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return ``acct`` and the 102 features, computed from amounts converted to the home currency."""
    converted_transfers = fx.convert_to_home_currency(
        read_valid_transfers(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
        rules,
    )
    return features.account_features(converted_transfers, rules)


def build_unlabelled_table(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Build the packed training table without the label column."""
    embeddings = read_embeddings(spark, data_dir, GRAPH.memory_dim)
    return training_table.merge_embeddings(
        build_home_currency_features(spark, data_dir, rules), embeddings
    )


def build_active_account_table(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return the ``build_unlabelled_table`` rows with features. A left join preserves partitioning for the next join."""
    embeddings = read_embeddings(spark, data_dir, GRAPH.memory_dim)
    return training_table.merge_embeddings(
        build_home_currency_features(spark, data_dir, rules), embeddings, "left"
    )


def build_active_inputs(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return ``acct`` and the 230 ``inputs`` for each account with at least one valid transfer."""
    return training_table.assemble_inputs(
        build_active_account_table(spark, data_dir, rules)
    ).select("acct", "inputs")


def build_inputs_with_class(
    spark: SparkSession, data_dir: str, rules: TransferRules = RULES
) -> DataFrame:
    """Return the output of ``build_active_inputs`` with a ``list_class`` column."""
    return labels.with_list_class(
        build_active_inputs(spark, data_dir, rules),
        *read_account_lists(spark, data_dir),
    )
