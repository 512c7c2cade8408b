"""Shard documents into contiguous ranges of a Hilbert curve over their metadata.

Documents that are close in every dimension are clustered in the same shard, so a filter on any
dimension can skip most shards using min/max statistics.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from fundtrail.llm import documents
from fundtrail.llm.curve import (
    INDEX_BITS,
    hilbert_index,
    binary_search_last,
    compute_curve_prefix_sums,
)
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.ordering import with_running_totals
from fundtrail.sources import files
from fundtrail.sources.scratch import materialize

BoundingBox = Mapping[str, tuple[Any, Any]]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight_column: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard in curve order.

    Each dimension is a column of any sortable scalar type and is bucketed into ``2 ** bits``
    equal-frequency cells. Shard sizes differ by at most one row. If ``weight_column`` names an
    integer column, each shard's total weight is instead within one row's weight of an even split.
    Null weights and weights below 1 are treated as 1.

    Nulls sort first in each dimension. Rows in the same cell, including those with identical text,
    follow document order and may span shards. Duplicate rows each get their own slot. Empty input
    produces empty output. Input columns are preserved unless an output column has the same name.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"needs at least one shard, and dimensions of 1 to {INDEX_BITS} bits in all"
        )

    @arrow_udf("bigint")
    def curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.reshape(cells.flatten().to_numpy(), (-1, len(dimensions))), bits
            )
        )

    cells = [
        _cell_index(col("row")[name], lower_bounds, 1 << bits)
        for name, lower_bounds in zip(
            dimensions, _compute_cell_bounds(docs, dimensions, 1 << bits)
        )
    ]
    row_weight = (
        greatest(col("row")[weight_column].cast("bigint"), lit(1))
        if weight_column
        else lit(1)
    )
    wrapped = documents.wrap_rows(docs, with_text="text" in docs.columns)
    indexed = materialize(
        wrapped.withColumns(
            {"curve_index": curve_index(array(*cells)), "load": row_weight}
        )
    )
    ordered, totals = compute_curve_prefix_sums(
        indexed, position="1", load_before="load"
    )
    shard_expr = f"CAST(CAST(load_before AS DECIMAL(20)) * {shards} DIV {max(totals['load_before'], 1)} AS INT)"
    sharded = ordered.selectExpr("*", f"{shard_expr} AS shard")
    # Small enough to broadcast: one row per shard.
    shard_starts = broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("start"))
    )
    with_slots = sharded.join(shard_starts, "shard").withColumn(
        "slot", col("position") - col("start")
    )
    return documents.unwrap_rows(
        with_slots, **{name: col(name) for name in ("curve_index", "shard", "slot")}
    )


def _compute_cell_bounds(
    docs: DataFrame, dimensions: Sequence[str], num_cells: int
) -> list[dict[int, Any]]:
    """Return the lower bound of each non-empty cell per dimension. Values are assigned to cells by midpoint rank."""
    axes = range(len(dimensions))

    def build_axis_struct(axis: int) -> Column:
        """Build a struct with only this axis set. All axes share a schema, so a single sort ranks all their values."""
        return struct(
            *(when(lit(i == axis), docs[dimensions[i]]).alias(f"v{i}") for i in axes)
        )

    values = docs.select(
        posexplode(array(*map(build_axis_struct, axes))).alias("axis", "value")
    )
    ranked = with_running_totals(
        aggregate(values, ["axis", "value"], n="count(*)"),
        ["axis"],
        col("value"),
        ["n"],
    )
    cell_expr = expr(f"(2 * n_before + n) * {num_cells} DIV (2 * n_total)")
    lower_bounds = [{} for _ in axes]
    for axis, cell, value in (
        ranked.groupBy("axis", cell_expr).agg(F.min("value")).collect()
    ):
        if value[axis] is not None:
            lower_bounds[axis][cell] = value[axis]
    return lower_bounds


def _cell_index(
    value: Column, lower_bounds: Mapping[int, Any], num_cells: int
) -> Column:
    if not lower_bounds:
        return lit(0)
    occupied = sorted(lower_bounds)
    bounds = array(
        *(
            lit(lower_bounds[occupied[bisect_left(occupied, cell)]])
            for cell in range(occupied[-1] + 1)
        )
    )
    return binary_search_last(lambda cell: get(bounds, cell) <= value, num_cells)


def write_shards(
    sharded: DataFrame,
    dimensions: Sequence[str],
    path: str,
    rows_per_file: int = 1 << 16,
) -> DataFrame:
    """Write each shard as files of ``rows_per_file`` consecutive slots, then write and return the manifest.

    Work is partitioned by file rather than by shard, so shards can be arbitrarily large. The manifest
    has one row per ``file`` with its ``shard``, ``first_slot``, ``n_rows`` and per-dimension ``bounds``.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs room for at least one row")
    chunks = sharded.repartition(
        "shard", expr(f"slot DIV {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    # Only a shard's last chunk can be partial, so file boundaries align with chunk boundaries.
    chunks.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(f"{path}/shards")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(f"{path}/shards")
    relative_path = substring_index(
        written.metadataColumn("_metadata")["file_path"], "/", -2
    )
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    manifest = written.groupBy("shard", relative_path.alias("file")).agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("n_rows"),
        struct(*bounds).alias("bounds"),
    )
    files.write_json(
        sharded.sparkSession, f"{path}/schema.json", sharded.schema.toDDL()
    )
    return files.write_parquet(manifest, f"{path}/manifest")


def _prune_manifest(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    manifest = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in box.items():
        manifest = manifest.filter(
            (col("bounds")[name]["high"] >= low) & (col("bounds")[name]["low"] <= high)
        )
    return manifest


def find_files_in_box(spark: SparkSession, path: str, box: BoundingBox) -> list[str]:
    """Return the paths of files whose min/max bounds overlap the bounding box, in curve order."""
    entries = (
        _prune_manifest(spark, path, box)
        .select("shard", "first_slot", "file")
        .collect()
    )
    return [f"{path}/shards/{row.file}" for row in sorted(entries)]


def find_shards_in_box(spark: SparkSession, path: str, box: BoundingBox) -> list[int]:
    """Return the sorted ids of the shards containing the files selected by ``find_files_in_box``."""
    return sorted(
        row.shard
        for row in _prune_manifest(spark, path, box)
        .select("shard")
        .distinct()
        .collect()
    )


def read_rows_in_box(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    """Read the rows inside the bounding box (inclusive), scanning only the files that overlap it."""
    reader = spark.read.schema(files.read_json(spark, f"{path}/schema.json")).option(
        "basePath", f"{path}/shards"
    )
    file_paths = find_files_in_box(spark, path, box)
    df = (
        reader.parquet(*file_paths)
        if file_paths
        else reader.parquet(f"{path}/shards").limit(0)
    )
    for name, (low, high) in box.items():
        df = df.filter(col(name).between(low, high))
    return df
