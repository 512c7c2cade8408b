"""Deterministic, size-bounded sampling that is independent of partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from fundtrail.sources.scratch import materialize

_OVERSAMPLE_ROWS = 64


def hash_sample(
    df: DataFrame,
    key_columns: list[str],
    size: int,
    total_weight: int,
    weight: str = "1",
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ratio of their ``key_columns`` hash to their ``weight``.

    ``total_weight`` is the sum of all row weights. A prefilter keeps about ``2 * size`` rows before
    the sort, so each task sends only its proportional share of the candidates.
    """
    priority = pmod(xxhash64(lit("sample"), *key_columns), lit(1 << 53)) / expr(weight)
    fraction = min(1.0, (2 * size + _OVERSAMPLE_ROWS) / max(total_weight, 1))
    return df.filter(priority < fraction * (1 << 53)).orderBy(priority).limit(size)


def stratified_sample(
    df: DataFrame, column: str, key_columns: list[str], size: int
) -> tuple[DataFrame, dict]:
    """Hash-sample up to ``size`` rows for each value of a low-cardinality ``column``.

    Returns the combined sample and the input row count per value.
    """
    df = materialize(df)
    counts = dict(df.groupBy(column).count().collect())
    samples = (
        hash_sample(df.filter(col(column) == value), key_columns, size, n)
        for value, n in counts.items()
    )
    return reduce(DataFrame.union, samples, df.limit(0)), counts
