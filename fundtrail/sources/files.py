"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import shutil
from collections.abc import Sequence
from contextlib import closing
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fundtrail.sources.schemas import Schema, to_ddl, empty_table

# Write options for vectors and packed records, which do not benefit from dictionary encoding or compression.
UNCOMPRESSED_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "none"}
# Write options for large tables of ids, counts and features.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of any one entry matching a glob pattern, or None. The rest of the listing stays in the JVM."""
    fs, hadoop_path = resolve_path(spark, folder)
    matches = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return matches[0].getPath().getName() if len(matches) else None


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getDirectoryCount() > 1


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def concatenate(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate files into a new file on the same file system.

    On a mounted file system, tasks copy the parts to their byte offsets in parallel. Other file systems
    allow only one writer per file, so the data is streamed through the driver.
    """
    fs, hadoop_path = resolve_path(spark, path)
    sources = [resolve_path(spark, part)[1] for part in parts]
    if fs.getUri().getScheme() != "file":
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for source in sources:
                with closing(fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        return
    local_target, *local_sources = (
        fs.makeQualified(file).toUri().getPath() for file in (hadoop_path, *sources)
    )
    *offsets, total_bytes = accumulate(
        (fs.getFileStatus(source).getLen() for source in sources), initial=0
    )
    fs.mkdirs(hadoop_path.getParent())
    with open(local_target, "xb") as target_file:
        target_file.truncate(total_bytes)

    def copy_part(path_and_offset: tuple[str, int]) -> None:
        with open(path_and_offset[0], "rb") as part_file, open(
            local_target, "r+b"
        ) as target_file:
            target_file.seek(path_and_offset[1])
            shutil.copyfileobj(part_file, target_file)

    spark.sparkContext.parallelize(zip(local_sources, offsets), len(parts)).foreach(
        copy_part
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet directories with a known schema. Return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(to_ddl(schema)).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def write_parquet(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by the written files."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
