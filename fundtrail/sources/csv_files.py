"""Read and write CSV files with a header. Quotes are escaped by doubling; there is no other escape character."""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv

from fundtrail.functions import literals
from fundtrail.sources import files, scratch
from fundtrail.sources.csv_records import CsvSplits
from fundtrail.sources.schemas import Schema, SchemaError, to_ddl

# Spark's minimum split size is 4 MB by default, so files below this threshold are effectively one task anyway.
MIN_SPLIT_BYTES = 8 << 20
# Target rows per partition when sorting and writing a single output file.
ROWS_PER_PART = 500_000
# Gzip files are not splittable and are read by one task, so cap the rows per file.
ROWS_PER_COMPRESSED_FILE = 50_000

# The quantifiers are possessive so that long fields match in linear time and constant stack space.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Use Python's spellings of NaN and infinity. Java's spellings are always accepted as well.
_PARSER_OPTIONS = {
    "mode": "FAILFAST",
    "escape": '"',
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_VALID_RECORD_PATTERN = literals.string(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
# from_csv treats U+FFFF as a line separator, so escape it before parsing and restore it afterwards.
_ESCAPE_SQL = r"replace(replace({}, '\uFFFE', '\uFFFE-'), '\uFFFF', '\uFFFE+')"
_UNESCAPE_SQL = r"replace(replace({}, '\uFFFE+', '\uFFFF'), '\uFFFE-', '\uFFFE')"


def write_csv(
    df: DataFrame, path: str, header: bool = True, compressed: bool = False
) -> None:
    """Write a new directory of CSV files, optionally gzipped. Sort order is preserved across part files."""
    gzip_options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE,
    }
    df.write.options(**(gzip_options if compressed else {})).csv(
        path,
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In a single-column file, an unquoted null would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    )


def write_single_csv(df: DataFrame, path: str, sort_col: str) -> None:
    """Write a single new CSV file sorted by ``sort_col``, omitting that column.

    Partitions are sorted and written in parallel, then concatenated.
    """
    spark = df.sparkSession
    sorted_df = (
        df.repartitionByRange(df.count() // ROWS_PER_PART + 1, sort_col)
        .sortWithinPartitions(sort_col)
        .drop(sort_col)
    )
    with scratch.temporary_folder(spark) as tmp_dir:
        write_csv(sorted_df.limit(0), f"{tmp_dir}/header")
        with scratch.freeing_shuffle_files(spark):
            write_csv(sorted_df, f"{tmp_dir}/rows", header=False)
        files.concatenate(
            spark,
            _list_part_files(spark, f"{tmp_dir}/header")
            + _list_part_files(spark, f"{tmp_dir}/rows"),
            path,
        )


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    names = (
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    return [
        f"{folder}/{name}"
        for name in sorted(
            names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using an explicit schema.

    Columns are matched by name, and ``optional`` columns are omitted if missing from the header. A
    malformed row fails the job. Empty strings and NaN become null.

    Large files are read in parallel, which requires an extra pass to find line breaks inside fields.
    Pass ``multiline=False`` to skip that pass if there are none. Gzip files are never split.
    """
    lines = spark.read.text(files.require_path(spark, path), lineSep="\n")
    header, file_schema = _read_header(lines, path, schema, optional)
    is_splittable = f"_metadata.file_size >= {MIN_SPLIT_BYTES} AND NOT endswith(_metadata.file_name, '.gz')"
    if multiline and not lines.filter(is_splittable).isEmpty():
        if (splits := CsvSplits(spark, path)).has_line_breaks:
            return _parse_records(splits.records(), header, file_schema).selectExpr(
                *_schema_select_exprs(schema, file_schema)
            )
        multiline = False
    # Set the line separator explicitly, because auto-detection also rewrites line breaks inside fields.
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        lineSep=line_sep,
        **_PARSER_OPTIONS,
    )
    return (
        reader.schema(to_ddl(file_schema))
        .csv(path)
        .selectExpr(*_schema_select_exprs(schema, file_schema))
    )


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional: Collection[str] = (),
    split_bytes: int | None = None,
) -> DataFrame:
    """Like ``read_csv``, but add a 1-based ``record_no`` in file order and each record's ``first_line`` in its file.

    The header is line 1, and every line feed ends a line. An unclosed quote raises an error immediately.
    """
    lines = spark.read.text(files.require_path(spark, path), lineSep="\n")
    header, file_schema = _read_header(lines, path, schema, optional)
    records = CsvSplits(spark, path, split_bytes).records()
    return _parse_records(records, header, file_schema).selectExpr(
        "record_no", "first_line", *_schema_select_exprs(schema, file_schema)
    )


def read_account_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV table with a non-nullable ``acct`` column, preserving empty ids as empty strings."""
    return read_csv(spark, path, schema).fillna("", "acct")


def _read_header(
    lines: DataFrame, path: str, schema: Schema, optional: Collection[str]
) -> tuple[str, Schema]:
    """Return the header line and the schema of its columns, raising if a required column is missing."""
    first_line = lines.first()
    header = first_line.value if first_line else ""
    column_names = next(csv.reader([header]))
    if missing := [
        name for name in schema if name not in column_names and name not in optional
    ]:
        raise SchemaError(f"{path}: the header lacks {', '.join(missing)}")
    return header, {name: schema.get(name, "string") for name in column_names}


def _schema_select_exprs(schema: Schema, file_schema: Schema) -> list[str]:
    present_cols = (name for name in schema if name in file_schema)
    return [
        f"nanvl({name}, NULL) AS {name}" if schema[name] == "double" else name
        for name in present_cols
    ]


def _parse_records(records: DataFrame, header: str, file_schema: Schema) -> DataFrame:
    """Parse each non-header record with ``from_csv``.

    Two stray quotes would merge the lines between them into one record, and the parser would stop after
    the first line. Quotes in a multiline record must therefore enclose whole fields.
    """
    expected_header = literals.string(header.rstrip("\r").replace('"', ""))
    is_data = rf"""CASE WHEN first_line = 1 AND replace(record, '"') = {expected_header} THEN false
        WHEN first_line = 1 THEN raise_error('the files have different headers: ' || record)
        WHEN contains(record, '\n') AND record NOT RLIKE {_VALID_RECORD_PATTERN}
        THEN raise_error('stray or unclosed quote in the record that starts on line ' || first_line) ELSE true END"""
    parsed_row = from_csv(
        expr(_ESCAPE_SQL.format("record")), to_ddl(file_schema), _PARSER_OPTIONS
    )
    field_exprs = (
        f"{(_UNESCAPE_SQL if dtype == 'string' else '{}').format(f'row.`{name}`')} AS `{name}`"
        for name, dtype in file_schema.items()
        if name not in ("record_no", "first_line")
    )
    return (
        records.filter(is_data)
        .withColumn("row", parsed_row)
        .selectExpr("record_no", "first_line", *field_exprs)
    )
