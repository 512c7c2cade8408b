"""Readers for a directory of Parquet tables, each named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.sources import files
from fundtrail.sources.schemas import TABLES, enforce_schema, to_ddl

MAX_BYTES_PER_TRIGGER = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, failing fast if it is missing or does not match its declared schema."""
    path = files.require_path(spark, f"{data_dir}/{name}.parquet")
    return enforce_schema(spark.read.parquet(path), TABLES[name], path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, limiting each micro-batch to ``MAX_BYTES_PER_TRIGGER`` or one larger file."""
    read_table(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_embeddings(spark: SparkSession, data_dir: str, dim: int) -> DataFrame:
    """Read the stored embeddings. A vector whose length is not ``dim`` fails the job that reads it."""
    error_message_sql = f"concat('embedding of ', acct, ' does not have {dim} values')"
    return read_table(spark, data_dir, "acct_embeddings").selectExpr(
        "acct",
        f"if(size(embedding) = {dim}, embedding, raise_error({error_message_sql})) AS embedding",
    )
