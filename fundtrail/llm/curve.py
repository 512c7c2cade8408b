"""Hilbert curve indexing and prefix sums over rows in Hilbert order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, from_json, get, lit, when

from fundtrail.llm.documents import KEY_COLUMNS
from fundtrail.llm.sampling import hash_sample

INDEX_BITS = 63

_SAMPLES_PER_PARTITION = 32
# With very many ranges, take fewer samples per range to limit the total sample size.
_MAX_TOTAL_SAMPLES = 1 << 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2 ** bits``.

    Consecutive indices map to adjacent cells. The algorithm is from Skilling, "Programming the
    Hilbert curve", 2004: undo each level's reflection and axis swap, then decode the
    interleaved bits as a Gray code.
    """
    axes = list(cells.T.astype(np.int64, order="C"))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def binary_search_last(predicate: Callable[[Column], Column], count: int) -> Column:
    """Return the last index in ``1 .. count - 1`` satisfying ``predicate``, or 0 if there is none.

    The predicate must evaluate to null for indices past that range.
    """
    steps = lit([1 << power for power in range(count.bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(predicate(acc + step), acc + step).otherwise(acc),
    )


def _array_literal(values: Iterable[int]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


class CurvePrefixSums(NamedTuple):
    rows: DataFrame
    totals: dict[str, int]


def compute_curve_prefix_sums(
    df: DataFrame, max_range_weight: int | None = None, **weights: str
) -> CurvePrefixSums:
    """Add an exclusive prefix sum column for each ``name=weight``, ordered by ``curve_index`` and document key.

    The input is scanned several times, mostly for a few columns, so it should be materialized.
    It is shuffled once, into ranges roughly balanced by the last weight: one per shuffle partition,
    or more if a range would otherwise exceed ``max_range_weight``. A boundary may fall between two
    ids with the same curve index, so skewed cells are split. The boundaries are literals in the plan,
    so a retried task gets the same rows; they do not affect the result.
    """
    range_keys = ["curve_index", "doc_order"]
    balance_weight = list(weights.values())[-1]
    (total,) = df.selectExpr(f"coalesce(sum({balance_weight}), 0)").first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        num_partitions, ceil(total / max_range_weight) if max_range_weight else 0
    )
    stride = min(max(_MAX_TOTAL_SAMPLES // num_ranges, 2), _SAMPLES_PER_PARTITION)
    sample = sorted(
        hash_sample(df, range_keys, num_ranges * stride, total, balance_weight)
        .select(range_keys)
        .collect()
    )
    bounds = sample[::stride] or [(0, 0)]
    indexes, ids = (_array_literal(column) for column in zip(*bounds))

    def is_at_or_after_bound(i: Column) -> Column:
        index = col("curve_index")
        return (index > get(indexes, i)) | (index == get(indexes, i)) & (
            col("doc_order") >= get(ids, i)
        )

    bucketed = df.withColumn(
        "range_no", binary_search_last(is_at_or_after_bound, len(bounds))
    )
    sums = bucketed.groupBy("range_no").agg(
        *(expr(f"sum({weight}) AS {name}") for name, weight in weights.items())
    )
    sums = {row.range_no: row for row in sums.collect()}
    window = (
        Window.partitionBy("range_no")
        .orderBy("curve_index", *KEY_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums, totals = {}, {}
    for name, weight in weights.items():
        offsets = list(
            accumulate(
                (sums[i][name] if i in sums else 0 for i in range(len(bounds))),
                initial=0,
            )
        )
        prefix_sums[name] = (
            get(_array_literal(offsets), "range_no")
            + F.sum(expr(weight)).over(window)
            - expr(weight)
        )
        totals[name] = offsets[-1]
    return CurvePrefixSums(
        bucketed.repartitionById(len(bounds), "range_no")
        .withColumns(prefix_sums)
        .drop("range_no"),
        totals,
    )
