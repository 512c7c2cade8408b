"""Evaluate past submissions and infer safe accounts from their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.functions import metrics
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import Lookup, distinct_flagged_accounts, with_list_flags


def score_submissions(
    submissions: DataFrame, submission_rows: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute each submission's confusion counts and F1 against the alert list."""
    predictions = aggregate(
        submission_rows.filter("acct IS NOT NULL"),
        ["submission_id", "acct"],
        flagged="bool_or(label <=> 1)",
    )
    counts = aggregate(
        with_list_flags(predictions, is_alert=alerts),
        ["submission_id"],
        n_accounts="count(*)",
        **metrics.confusion_counts("flagged", "is_alert"),
    )
    count_columns = ["n_accounts", "tp", "fp", "fn"]
    joined = submissions.join(counts, "submission_id", "left").fillna(0, count_columns)
    return joined.selectExpr(
        "submission_id", "public_f1", *count_columns, f"{metrics.F1} AS f1"
    )


def find_cleared_accounts(
    submissions: DataFrame, submission_rows: DataFrame
) -> DataFrame:
    """Find the accounts flagged by a submission with a public F1 of 0, which implies they are all false positives."""
    zero_f1_lookup = Lookup(
        submissions.filter("public_f1 = 0").select("submission_id", "submitted_at"),
        ["submission_id"],
    )
    flagged = (
        submission_rows.filter("label = 1 AND acct IS NOT NULL")
        .select("submission_id", "acct")
        .distinct()
    )
    return aggregate(
        zero_f1_lookup.attach(flagged, "acct", how="inner"),
        ["acct"],
        zero_submissions="count(*)",
        first_flagged_at="min(submitted_at)",
    )


def extend_safe_list(
    safe_accounts: DataFrame, cleared_accounts: DataFrame
) -> DataFrame:
    """Merge cleared accounts into the safe list, with their zero-F1 submission count and first flagged time."""
    merged = distinct_flagged_accounts(safe_accounts, "is_listed").join(
        cleared_accounts, "acct", "full"
    )
    return merged.selectExpr(
        "acct",
        "is_listed IS NULL AS is_new",
        "coalesce(zero_submissions, 0) AS zero_submissions",
        "first_flagged_at",
    )
