"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundtrail.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local Spark property holding the current directory for intermediate tables.
_SCOPE_KEY = "fundtrail.scratch.scope"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fundtrail-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the current scratch directory."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or shared_root(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def temporary_checkpoint(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpointed DataFrame and delete its files on exit. It must not be read after the block."""
    checkpointed_df = checkpoint(frame)
    fs, hadoop_path = files.resolve_path(
        frame.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    try:
        yield checkpointed_df
    finally:
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to allow column pruning and predicate pushdown."""
    return store(frame, new_scratch_path(frame.sparkSession, "table"), **options)


def compact(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame with fast zstd compression."""
    return materialize(frame, **files.ZSTD_OPTIONS)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with temporary_tables(spark):
        return store(build_fn(), path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block."""
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_KEY)
    with temporary_folder(spark) as tmp_dir:
        sc.setLocalProperty(_SCOPE_KEY, tmp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, previous_scope)


def store(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a Parquet table and read it back. Shuffle files are never reused, so they are cleaned up immediately."""
    with freeing_shuffle_files(frame.sparkSession):
        return files.write_parquet(frame, path, **options)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block.

    Session config is shared across threads, so the last concurrent writer to finish restores the original value.
    """
    # Store the lock on the session, since this module is pickled for the executors.
    lock, previous_values = vars(spark).setdefault(
        "_fundtrail_writers", (threading.Lock(), [])
    )
    with lock:
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit. Its tables must not be read after the block."""
    tmp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = files.resolve_path(spark, tmp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield tmp_dir
    finally:
        fs.delete(hadoop_path, True)
