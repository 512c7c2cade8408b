"""Partition legs by account in a single shuffle, handling hub accounts (hot keys) separately.

Map-side aggregation helps only if each task reads many legs of the same account. In a large table that
is true only for hubs. For other accounts it sorts or hashes a whole input split and spills without
reducing the data, so their legs are shuffled once, unaggregated, into partitions of a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from fundtrail.operators.grouping import aggregate
from fundtrail.settings import SEED

LEGS_PER_TASK = 500_000
# Up to this many legs can be pre-aggregated in memory, regardless of partitioning.
SMALL_TABLE_MAX_LEGS = 2_000_000

_MAX_HUBS = 4096
_SAMPLES_PER_HUB = 200


class AccountPartitioner:
    """Choose the partition count and detect hub accounts for a table with an ``acct`` column.

    A hub fills at least half a partition. Hubs are detected by sampling: errors can cause skew, but never data loss.
    """

    def __init__(self, legs: DataFrame):
        num_legs = legs.count()
        self.pays = num_legs > SMALL_TABLE_MAX_LEGS
        self.tasks = max(
            ceil(num_legs / LEGS_PER_TASK),
            legs.sparkSession.sparkContext.defaultParallelism,
        )
        self.hubs: list[int] = []
        if self.pays:
            hub_threshold = max(LEGS_PER_TASK / 2, num_legs / _MAX_HUBS)
            fraction = min(_SAMPLES_PER_HUB / hub_threshold, 1.0)
            sampled = legs.selectExpr("hash(acct) AS key_hash").sample(
                fraction, seed=SEED
            )
            counts = aggregate(sampled, ["key_hash"], n="count(*)")
            self.hubs = [
                row.key_hash
                for row in counts.filter(f"n >= {fraction * hub_threshold}").collect()
            ]

    def is_hub(self, account_column: str = "acct") -> str:
        return (
            f"(hash({account_column}) IN ({', '.join(map(str, self.hubs))}))"
            if self.hubs
            else "false"
        )

    def ordinary(self, legs: DataFrame) -> DataFrame:
        """Return non-hub legs partitioned by account, so per-account aggregations and windows need no further shuffle."""
        return legs.filter(f"NOT {self.is_hub()}").repartition(self.tasks, "acct")


def aggregate_per_account(
    legs: DataFrame,
    partitioned_agg: Callable[[DataFrame], DataFrame],
    map_side_agg: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``map_side_agg`` to small tables and hubs, and the equivalent ``partitioned_agg`` to all other legs."""
    partitioner = AccountPartitioner(legs)
    if not partitioner.pays:
        return map_side_agg(legs)
    non_hubs = partitioned_agg(partitioner.ordinary(legs))
    return (
        non_hubs.unionByName(map_side_agg(legs.filter(partitioner.is_hub())))
        if partitioner.hubs
        else non_hubs
    )
