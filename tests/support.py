"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fundtrail.sources import files
from fundtrail.sources.schemas import TABLES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_transfer(
    txn_id,
    payer="A",
    payee="B",
    day=1,
    time="12:00:00",
    amount=10.0,
    currency="TWD",
    is_self_transfer="N",
    memo=None,
):
    return (txn_id, payer, payee, day, time, amount, currency, is_self_transfer, memo)


def arrow_table(schema: Schema | str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, given a schema or the name of an input table."""
    columns = TABLES[schema] if isinstance(schema, str) else schema
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in sort_cols or df.columns[:1]]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Register the input tables in `data_dir` as DuckDB views and run a query against them."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        (f for f in actual.schema if not pa.types.is_list(f.type)),
        key=lambda f: pa.types.is_floating(f.type),
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
                err_msg=name,
            )


def auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(
        sorted_negatives, positives, "left"
    ) + np.searchsorted(sorted_negatives, positives, "right")
    return doubled_ranks.mean() / 2 / len(sorted_negatives)


def read_csv_rows(csv_dir: str) -> list[dict[str, str]]:
    """Read the rows of all CSV part files in a directory, in filename order."""
    return [
        row
        for part_file in sorted(Path(csv_dir).glob("part-*"))
        for row in csv.DictReader(io.StringIO(part_file.read_text("utf-8")))
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _executed_operators(df: DataFrame) -> Iterator:
    """Execute the query with adaptive query execution disabled and yield its physical operators."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows output by the query's Parquet scans."""
    scans = (node for node in _executed_operators(df) if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(df: DataFrame, column: str) -> int:
    """Return the number of rows written by shuffles whose schema includes `column`."""
    shuffles = (
        node for node in _executed_operators(df) if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in node.schema().fieldNames()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def bytes_per_shuffled_row(df: DataFrame, column: str) -> float:
    """Return the mean uncompressed row size in bytes for shuffles whose schema includes `column`."""
    shuffles = (
        node for node in _executed_operators(df) if node.nodeName() == "Exchange"
    )
    metrics = [
        node.metrics() for node in shuffles if column in node.schema().fieldNames()
    ]
    num_bytes, num_rows = (
        sum(m.apply(name).value() for m in metrics)
        for name in ("dataSize", "shuffleRecordsWritten")
    )
    return num_bytes / num_rows


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""
