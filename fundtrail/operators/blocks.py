"""Co-locate account vectors with the rows that reference them, one block of rows at a time.

Joining a 1 KB vector to every edge would multiply the shuffle size and skew a hub's edges onto one
task. Instead, the rows are hashed into blocks of bounded size, each block receives one copy of
every vector it references, and a NumPy kernel processes the cogrouped rows and vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fundtrail.functions import literals
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import salted_join
from fundtrail.operators.ordering import number_rows
from fundtrail.sources.schemas import Schema, to_ddl
from fundtrail.sources.scratch import checkpoint, compact

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Maximum number of an account's batches in one window partition.
BATCHES_PER_SPAN = 16384
# Maximum number of blocks that one task replicates a hub's vector to.
VECTOR_COPIES_PER_TASK = 16384
# Every pass rereads the vectors, so capping the number of passes keeps the work linear in the input size.
MAX_PASSES = 24
# Target number of blocks per task regardless of table size, because a task sorts all its blocks and their vectors.
BLOCKS_PER_TASK = 3


def count_rows_per_batch(df: DataFrame) -> dict[int, int]:
    """Return the row count of each batch, in ascending ``batch_id`` order."""
    return dict(sorted(df.groupBy("batch_id").count().collect()))


def split(df: DataFrame, hash_columns: str, rows_per_block: int) -> DataFrame:
    """Add a ``block`` column that splits each batch evenly by hashing the unique key ``hash_columns``.

    Input without a ``batch_id`` is treated as one batch. The column's metadata holds the total block ``count``.
    """
    checkpointed = checkpoint(
        df if "batch_id" in df.columns else df.selectExpr("*", "0L AS batch_id")
    )
    block_counts = {
        batch: ceil(size / rows_per_block)
        for batch, size in count_rows_per_batch(checkpointed).items()
    }
    block = expr(
        f"pmod(xxhash64({hash_columns}), {literals.int_map(block_counts)}[batch_id])"
    )
    return checkpointed.select(
        "*", block.alias("block", metadata={"count": sum(block_counts.values())})
    )


def split_into_ordered_blocks(
    df: DataFrame, order_by: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Like ``split`` for one batch, but by ranges of the unique key ``order_by``, as adjacent rows share accounts."""
    numbered, row_count = number_rows(df, order_by, "_place", store=compact)
    block = expr(f"_place DIV {rows_per_block}").alias(
        "block", metadata={"count": ceil(row_count / rows_per_block)}
    )
    return numbered.select(*df.columns, expr("0L AS batch_id"), block)


def process_in_passes(
    blocks: DataFrame, key: str, blocks_per_pass: int, func: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the results of ``func(predicate)`` over predicates that partition the values of the column ``key``.

    The replicated vectors are many times larger than the rows that reference them. To limit disk usage, each
    pass's result is materialized and its vector copies are released before the next pass starts.
    """
    num_passes = min(
        ceil(blocks.schema["block"].metadata["count"] / blocks_per_pass), MAX_PASSES
    )
    if num_passes <= 1:
        return func("true")
    return reduce(
        DataFrame.union,
        (compact(func(f"pmod({key}, {num_passes}) = {i}")) for i in range(num_passes)),
    )


def get_referenced_accounts(blocks: DataFrame, accounts_expr: str) -> DataFrame:
    """Return the distinct accounts that each block references in the array expression ``accounts_expr``."""
    return blocks.selectExpr(
        "batch_id", "block", f"explode({accounts_expr}) AS acct"
    ).distinct()


def join_vectors(
    account_refs: DataFrame, vectors: DataFrame, on: Sequence[str] = ("acct",)
) -> DataFrame:
    """Join vectors to the accounts that ``get_referenced_accounts`` returns for the blocks of a ``split``.

    A hub has one row per block, so the join is salted when there are too many blocks for one task.
    """
    if account_refs.schema["block"].metadata["count"] <= VECTOR_COPIES_PER_TASK:
        return account_refs.join(vectors, list(on))
    return salted_join(checkpoint(account_refs), vectors, "batch_id, block", on)


def replicate_to_blocks(
    vectors: DataFrame, blocks_col: str, block_count: int
) -> DataFrame:
    """Replicate each account's row to every ``block`` in its array ``blocks_col``, out of ``block_count`` blocks.

    A hub with too many blocks for one task first has its array split across tasks. No other rows are shuffled.
    """
    if block_count > VECTOR_COPIES_PER_TASK:
        num_partitions = int(
            vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        is_hub = F.size(blocks_col) > VECTOR_COPIES_PER_TASK
        chunk_starts = f"explode(sequence(1, size({blocks_col}), {VECTOR_COPIES_PER_TASK})) AS start"
        hub_chunks = vectors.filter(is_hub).selectExpr("*", chunk_starts)
        hub_chunks = hub_chunks.withColumn(
            blocks_col, F.slice(blocks_col, "start", VECTOR_COPIES_PER_TASK)
        )
        vectors = vectors.filter(~is_hub).union(
            hub_chunks.repartition(num_partitions, "acct", "start").drop("start")
        )
    return vectors.selectExpr("*", f"explode({blocks_col}) AS block").drop(blocks_col)


def with_previous_version(account_refs: DataFrame, history: DataFrame) -> DataFrame:
    """Add each account's latest ``version`` strictly before the row's batch, or null if there is none.

    A hub is referenced by every block of every batch. To avoid skew, the window runs over one row per account
    and batch, partitioned into spans of batches. Earlier versions are carried forward using one row per span.
    """
    timeline = build_version_timeline(account_refs, history)
    earlier_spans = "OVER (PARTITION BY acct ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    span_versions = aggregate(timeline, ["acct", "span"], version="max(version)")
    prior = span_versions.selectExpr(
        "acct", "span", f"max(version) {earlier_spans} AS carried"
    )
    in_span = timeline.selectExpr(
        "*", "max(version) OVER (PARTITION BY acct, span ORDER BY batch_id) AS newest"
    )
    latest = in_span.join(prior, ["acct", "span"]).selectExpr(
        "acct", "batch_id", "greatest(newest, carried) version"
    )
    return account_refs.join(latest, ["acct", "batch_id"]).select(
        *account_refs.columns, "version"
    )


def build_version_timeline(account_refs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the batches that reference each account or first see a new ``version`` of it, with their ``span``."""
    versions = history.selectExpr("acct", "version + 1 AS batch_id", "version")
    events = versions.unionByName(
        account_refs.select("acct", "batch_id"), allowMissingColumns=True
    )
    timeline = aggregate(events, ["acct", "batch_id"], version="max(version)")
    return timeline.selectExpr("*", f"floor(batch_id / {BATCHES_PER_SPAN}) AS span")


def repartition_blocks(
    blocks: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition both ``map_blocks`` inputs if the session's shuffle partitions would each get too many blocks."""
    num_tasks = ceil(blocks.schema["block"].metadata["count"] / BLOCKS_PER_TASK)
    if num_tasks <= int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return blocks, vectors
    return blocks.repartition(num_tasks, "batch_id", "block"), vectors.repartition(
        num_tasks, "batch_id", "block"
    )


def map_blocks(
    blocks: DataFrame, vectors: DataFrame, kernel: Kernel, schema: Schema
) -> DataFrame:
    """Call ``kernel(rows, vectors)`` once per block."""
    # The two inputs may share lineage; fresh aliases avoid ambiguous column references in the cogroup.
    grouped_rows, grouped_vectors = (
        df.selectExpr(*(f"{name} AS {name}" for name in df.columns)).groupBy(
            "batch_id", "block"
        )
        for df in (blocks, vectors)
    )
    return grouped_rows.cogroup(grouped_vectors).applyInArrow(kernel, to_ddl(schema))


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of arrays or ``to_packed_binary`` values to a float64 matrix. Nulls become rows of zeros."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        values = np.frombuffer(b"".join(np.asarray(column.drop_null())), "<f8").reshape(
            -1, width
        )
    else:
        values = pc.list_flatten(column).to_numpy().reshape(-1, width)
    if column.null_count == 0:
        return values.astype(np.float64, copy=False)
    matrix = np.zeros((len(column), width))
    matrix[np.asarray(column.is_valid())] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_packed_binary(matrix: np.ndarray, dtype: str = "<f8") -> pa.Array:
    """Pack each row into one binary value, which Spark stores and shuffles without per-element overhead."""
    buffer = pa.py_buffer(matrix.astype(dtype, copy=False).tobytes())
    row_type = pa.binary(np.dtype(dtype).itemsize * matrix.shape[1])
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


class BlockAccounts:
    """The accounts fetched for a block, padded with a final row of zeros that all unknown accounts map to."""

    def __init__(self, table: pa.Table):
        self.table = table

    def find(self, accounts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(accounts, value_set=self.table["acct"])
            .fill_null(len(self.table))
            .to_numpy()
        )

    def vectors(self, name: str, width: int) -> np.ndarray:
        return np.vstack([to_matrix(self.table[name], width), np.zeros(width)])

    def numbers(self, name: str) -> np.ndarray:
        return np.pad(self.table[name].to_numpy(), (0, 1))
