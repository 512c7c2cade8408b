"""Jobs that give investigators leads and evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import score_log, similarity, tracing
from fundtrail.plans.inputs import read_account_lists, read_valid_transfers
from fundtrail.settings import GRAPH
from fundtrail.sources.tables import read_embeddings, read_table


def review_queue(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Return the highest-risk unlisted accounts from the latest logged round, with their activity counts."""
    scores = score_log.get_latest_scores(read_table(spark, data_dir, "round_scores"))
    alerts, safe_accounts = read_account_lists(spark, data_dir)
    return score_log.build_review_queue(
        scores,
        read_valid_transfers(spark, data_dir),
        alerts.select("acct").union(safe_accounts),
        length,
    )


def trace_funds_from_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds from alerted accounts, with the minimum hop count and earliest arrival time."""
    return tracing.trace_funds(
        read_valid_transfers(spark, data_dir),
        read_table(spark, data_dir, "alert_accts"),
    )


def nearest_alerted_account(
    spark: SparkSession, data_dir: str, dim: int = GRAPH.memory_dim
) -> DataFrame:
    """Find each requested account's approximate nearest neighbor among alerted accounts by embedding similarity."""
    embeddings = read_embeddings(spark, data_dir, dim)
    request_embeddings, alert_embeddings = (
        embeddings.join(
            read_table(spark, data_dir, table_name).select("acct").distinct(), "acct"
        )
        for table_name in ("predict_requests", "alert_accts")
    )
    return similarity.find_nearest_accounts(
        request_embeddings, alert_embeddings, dim
    ).withColumnRenamed("nearest", "alert_acct")
