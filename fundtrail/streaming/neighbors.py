"""Maintain each account's latest interactions in Spark's keyed state store.

A micro-batch reads and writes state only for its own keys, regardless of total state size. To limit
skew, each task keeps only the latest legs per account before the shuffle, so hot keys receive few rows.

Spark calls Python once per key, which costs more than merging a thousand legs. Streams that start
with a large backlog therefore bucket accounts into shared keys. Other streams use one key per account.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundtrail.operators import graph
from fundtrail.operators.transfers import explode_legs
from fundtrail.session import session_with
from fundtrail.settings import GRAPH, GraphSettings
from fundtrail.sources import files
from fundtrail.sources.schemas import to_ddl
from fundtrail.sources.versions import VersionStore

# Accounts share state keys if the backlog exceeds this many transfers. The minimum key count allows for growth.
SMALL_BACKLOG_TRANSFERS = 100_000
MIN_STATE_KEYS = 4096
TRANSFERS_PER_KEY = 1024
# Cap the backlog per task, since each task sorts its legs and holds the state it updates.
TRANSFERS_PER_TASK = 1_000_000

# Sort key for interactions: fields are compared in order, and greater means more recent.
_INTERACTION_FIELDS = {
    "instant": "bigint",
    "txn_id": "bigint",
    "received": "boolean",
    "t": "bigint",
    "counterparty": "string",
}
_ARROW_TYPES = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
# Each key's state is one Arrow batch with this schema, sorted by account and then newest first.
_LEG_SCHEMA = pa.schema(
    {"acct": pa.string()}
    | {name: _ARROW_TYPES[sql_type] for name, sql_type in _INTERACTION_FIELDS.items()}
)
_ALL_KEYS = 2**63 - 1
_BATCHES_PER_CHUNK = 50

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}


def with_rocksdb_state(spark: SparkSession, backlog_size: int = 0) -> SparkSession:
    """Return a session that uses the RocksDB state store, which keeps memory bounded as state grows.

    New streams get enough state partitions for ``backlog_size`` transfers.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(backlog_size / TRANSFERS_PER_TASK),
    )
    return session_with(
        spark, _ROCKSDB_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def build_neighbor_writer(
    transfers_df: DataFrame,
    state_dir: str,
    settings: GraphSettings = GRAPH,
    backlog_size: int = 0,
) -> DataStreamWriter:
    """Build a writer that merges a stream of valid transfers into the state. Late data is ranked by event time.

    ``backlog_size`` is the estimated transfer count. It sets the key count for new state and does not affect results.
    """
    key_expr = f"pmod(xxhash64(acct), {_key_count(transfers_df.sparkSession, state_dir, backlog_size)}L) AS key"
    # Shuffle the legs as per-account arrays, then explode them within their key's partition.
    partitioned_df = (
        get_latest_per_task(transfers_df, settings)
        .selectExpr(key_expr, "*")
        .repartition("key")
    )
    merged_df = (
        partitioned_df.selectExpr("key", "acct", "inline(newest)")
        .groupBy("key")
        .applyInPandasWithState(
            partial(_merge_state, settings.neighbors),
            "key bigint",
            "legs binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return (
        merged_df.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", state_dir)
    )


def _key_count(spark: SparkSession, state_dir: str, backlog_size: int) -> int:
    """Return the number of state keys, persisted on first start so that an account's key never changes."""
    layout_store = VersionStore(spark, f"{state_dir}/layout")
    if not layout_store.folders:
        num_keys = (
            max(ceil(backlog_size / TRANSFERS_PER_KEY), MIN_STATE_KEYS)
            if backlog_size > SMALL_BACKLOG_TRANSFERS
            else _ALL_KEYS
        )
        with layout_store.writing() as version_dir:
            files.write_json(spark, f"{version_dir}/layout.json", {"keys": num_keys})
    return files.read_json(spark, f"{layout_store.current}/layout.json")["keys"]


def read_neighbors(
    spark: SparkSession, state_dir: str, batch_id: int | None = None
) -> DataFrame:
    """Read the state as of the latest micro-batch, or an earlier ``batch_id`` that Spark still retains.

    Interactions are ranked by ``recency``, starting at 1. Safe to call while the stream is running.
    """
    reader = spark.read.format("statestore").options(
        **({} if batch_id is None else {"batchId": batch_id})
    )
    state_df = reader.load(state_dir).select("value.groupState.legs")
    return state_df.mapInArrow(
        _deserialize_state, f"acct string, {to_ddl(_INTERACTION_FIELDS)}, place int"
    ).selectExpr(
        "acct",
        "place + 1 AS recency",
        "counterparty AS neighbor",
        "txn_id",
        "if(received, 'recv', 'send') AS direction",
        "t",
    )


def get_latest_per_task(
    transfers_df: DataFrame, settings: GraphSettings = GRAPH
) -> DataFrame:
    """Pre-aggregate each chunk of a task's input into one row per account with its ``newest`` interactions."""
    interactions_df = explode_legs(
        graph.build_events(transfers_df, graph=settings)
    ).selectExpr("*", "side = 'recv' AS received")
    aggregate_fn = partial(_aggregate_latest_legs, settings.neighbors)
    output_schema = f"acct string, newest array<struct<{to_ddl(_INTERACTION_FIELDS)}>>"
    return interactions_df.select("acct", *_INTERACTION_FIELDS).mapInArrow(
        aggregate_fn, output_schema
    )


def _rank_within_account(sorted_legs: pa.RecordBatch) -> np.ndarray:
    """Return each leg's zero-based rank within its account."""
    run_ends = pc.run_end_encode(sorted_legs["acct"]).run_ends.to_numpy()
    run_lengths = np.diff(run_ends, prepend=0)
    return np.arange(len(sorted_legs)) - np.repeat(run_ends - run_lengths, run_lengths)


def _get_latest_legs(count: int, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    sorted_legs = pa.concat_batches(batches).sort_by(
        [(name, "descending") for name in _LEG_SCHEMA.names]
    )
    return sorted_legs.filter(_rank_within_account(sorted_legs) < count)


def _aggregate_latest_legs(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        latest_legs = _get_latest_legs(count, chunk)
        offsets = np.flatnonzero(_rank_within_account(latest_legs) == 0)
        legs_by_account = pa.ListArray.from_arrays(
            np.r_[offsets, len(latest_legs)],
            latest_legs.drop_columns("acct").to_struct_array(),
        )
        yield pa.record_batch(
            {"acct": latest_legs["acct"].take(offsets), "newest": legs_by_account}
        )


def _merge_state(
    count: int, _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterable[pd.DataFrame]:
    state_batches = (
        [pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), _LEG_SCHEMA)]
        if state.exists
        else []
    )
    for pdf in arrivals:
        columns = [
            pa.array(pdf[field.name].to_numpy(), field.type, from_pandas=True)
            for field in _LEG_SCHEMA
        ]
        state_batches = [
            _get_latest_legs(
                count, [*state_batches, pa.record_batch(columns, schema=_LEG_SCHEMA)]
            )
        ]
    state.update((state_batches[0].serialize().to_pybytes(),))
    return ()


def _deserialize_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        legs = pa.concat_batches(
            pa.ipc.read_record_batch(payload.as_buffer(), _LEG_SCHEMA)
            for payload in batch["legs"]
        )
        yield legs.append_column(
            "place", pa.array(_rank_within_account(legs), pa.int32())
        )
