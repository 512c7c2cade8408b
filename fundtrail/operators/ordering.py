"""Distributed row numbering and running totals that avoid a single-partition window.

Rows are range-partitioned into evenly sized partitions. Each partition is processed independently,
and only one total per partition is needed to compute the offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fundtrail.functions import literals
from fundtrail.operators.grouping import aggregate
from fundtrail.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    start: int = 0,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> NumberedRows:
    """Number rows consecutively from ``start``. ``order_by`` must be unique; ``store`` materializes the sorted rows."""
    partitioned = store(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_INDEX_IN_PARTITION} AS _row"
        )
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    numbered = partitioned.selectExpr(
        *df.columns, f"{literals.int_array(offsets)}[_slice] + _row AS {output_column}"
    )
    return NumberedRows(numbered, sum(row_counts.values()))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``, the group total.

    ``order_by`` must be unique within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = [*keys, "_slice"]
    group_window = f"PARTITION BY {', '.join(keys)}"
    offsets = aggregate(
        partitioned, partition_keys, **{name: f"sum({name})" for name in columns}
    ).selectExpr(
        *partition_keys,
        *(
            f"sum({name}) OVER ({group_window} ORDER BY _slice) - {name} AS {name}_before"
            for name in columns
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in columns),
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": expr(f"{name}_before - {name}")
        + F.sum(name).over(local_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(prefix_sums)
        .drop("_slice")
    )
