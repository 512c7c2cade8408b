"""Jobs that compute approximate statistics with sketches, where exact results do not justify the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.operators import sketches
from fundtrail.plans.inputs import read_valid_transfers


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct payee and payer counts, using bounded memory even for hub accounts."""
    return sketches.estimate_distinct_counterparties(
        read_valid_transfers(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency, for comparison with the large-transfer threshold."""
    return sketches.estimate_amount_quantiles(read_valid_transfers(spark, data_dir))


def approx_hub_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the accounts that send or receive a large share of all transfers (heavy hitters)."""
    return sketches.find_hub_accounts(read_valid_transfers(spark, data_dir), min_share)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active account counts over trailing 1-, 7- and 30-day windows, to size the memory state."""
    return sketches.estimate_active_accounts(read_valid_transfers(spark, data_dir))
