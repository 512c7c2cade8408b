"""Jobs that process the alert list, the safe list and past submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import labels, submissions
from fundtrail.operators.transfers import get_active_accounts
from fundtrail.plans.inputs import read_account_lists, read_valid_transfers
from fundtrail.settings import SELF_TRAINING, SelfTrainingSettings
from fundtrail.sources import files, scratch
from fundtrail.sources.tables import read_table
from fundtrail.sources.upserts import UpsertTable
from fundtrail.sources.versions import publish_version


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SelfTrainingSettings = SELF_TRAINING,
) -> DataFrame:
    """Hold out 10 alerted and 10 safe accounts for evaluation, and write the holdout and training sets separately."""
    accounts = labels.with_list_class(
        get_active_accounts(read_valid_transfers(spark, data_dir)),
        *read_account_lists(spark, data_dir),
    )
    split = labels.assign_holdout_by_count(
        accounts, settings.holdout_per_class, settings.seed
    )
    with publish_version(spark, out_dir) as version_dir:
        holdout = files.write_parquet(
            split.filter("held_out"), f"{version_dir}/holdout.parquet"
        )
        training = files.write_parquet(
            split.filter("NOT held_out"), f"{version_dir}/training.parquet"
        )
    return holdout.union(training)


def class_balance(
    spark: SparkSession, data_dir: str, settings: SelfTrainingSettings = SELF_TRAINING
) -> DataFrame:
    """Compute class sizes, audit counts for the alert and safe lists, and the positive class weight."""
    active_accounts = get_active_accounts(read_valid_transfers(spark, data_dir))
    return labels.class_balance(
        active_accounts,
        *read_account_lists(spark, data_dir),
        settings.holdout_per_class,
    )


def pu_seed_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seed set for positive-unlabeled learning from all active accounts on the alert or safe list."""
    return labels.build_seed_set(
        get_active_accounts(read_valid_transfers(spark, data_dir)),
        *read_account_lists(spark, data_dir),
    )


def update_safe_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert accounts flagged by submissions with an F1 score of zero into the stored safe list."""
    cleared_accounts = submissions.find_cleared_accounts(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "submission_rows"),
    )
    updated_safe_list = submissions.extend_safe_list(
        read_table(spark, data_dir, "safe_accts"), cleared_accounts
    )
    target_table = UpsertTable(
        spark,
        out_dir or scratch.new_scratch_path(spark, "safe-list"),
        ["acct"],
        dict(updated_safe_list.dtypes),
    )
    target_table.upsert_changed(updated_safe_list)
    return target_table.read().drop("version")


def evaluate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each past submission against the current alert list."""
    return submissions.score_submissions(
        read_table(spark, data_dir, "submissions"),
        read_table(spark, data_dir, "submission_rows"),
        read_table(spark, data_dir, "alert_accts"),
    )
