"""Ingestion of raw transfer files: line parsing, type casting and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import literals, validity
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import CALENDAR_TABLE_BYTES, Lookup
from fundtrail.operators.transfers import filter_valid
from fundtrail.sources.csv_files import FIELD_PATTERN
from fundtrail.sources.schemas import TRANSFER_FIELDS
from fundtrail.sources.scratch import checkpoint
from fundtrail.sources.upserts import ChangeLog

HEADER = ",".join(TRANSFER_FIELDS)
FILE_LOG_SCHEMA = {"file_name": "string"}

# Spark's CSV reader accepts stray and unclosed quotes, but those lines must be quarantined.
_LINE_PATTERN = literals.string(
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(TRANSFER_FIELDS) - 1}}}\z"
)
_FIELD_AND_COMMA_PATTERN = literals.string(f"({FIELD_PATTERN}),")
_INTEGER_PATTERN = literals.string(r"\A[+-]?[0-9]++\z")
_DECIMAL_PATTERN = literals.string(r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z")


def _unquote_expr(field: str) -> str:
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')"""


def split_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``shape`` ('skipped', 'bad_shape' or 'ok') and, if 'ok', its fields as strings."""
    input_columns = lines.columns
    text = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    shape = f"CASE WHEN text IN ('', '{HEADER}') THEN 'skipped' WHEN text RLIKE {_LINE_PATTERN} THEN 'ok' ELSE 'bad_shape' END"
    fields = f"if(shape = 'ok', regexp_extract_all(concat(text, ','), {_FIELD_AND_COMMA_PATTERN}), NULL)"
    return (
        lines.selectExpr("*", f"{text} AS text")
        .selectExpr("*", f"{shape} AS shape")
        .selectExpr("*", f"{fields} AS fields")
        .selectExpr(
            *input_columns,
            "shape",
            *(
                f"{_unquote_expr(f'fields[{i}]')} AS {name}"
                for i, name in enumerate(TRANSFER_FIELDS)
            ),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for 'loaded' lines, its typed fields.

    The other statuses are 'skipped' (headers and empty lines), 'bad_shape' and 'bad_number'.
    """
    status = f"""CASE WHEN shape != 'ok' THEN shape
        WHEN txn_date IS NOT NULL AND (txn_date NOT RLIKE {_INTEGER_PATTERN} OR try_cast(txn_date AS INT) IS NULL)
          OR txn_amt NOT RLIKE {_DECIMAL_PATTERN} THEN 'bad_number'
        ELSE 'loaded' END"""
    # explode blocks predicate pushdown, which would otherwise duplicate the whole split expression.
    with_status = split_lines(lines).selectExpr(
        "*", f"explode(array({status})) AS status"
    )
    cast_exprs = (
        f"if(status = 'loaded', try_cast({name} AS {dtype}), NULL) AS {name}"
        for name, dtype in TRANSFER_FIELDS.items()
    )
    return with_status.selectExpr(*lines.columns, "status", *cast_exprs)


def parse_valid_transfers(lines: DataFrame) -> DataFrame:
    """Parse lines and return the valid transfers, using ``line_id`` as ``txn_id``."""
    return filter_valid(parse_lines(lines).filter("status = 'loaded'")).selectExpr(
        "line_id AS txn_id", *TRANSFER_FIELDS
    )


def filter_new_files(lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Keep only lines from files that are not yet in the file log."""
    return Lookup(file_log, ["file_name"]).attach(lines, "line_id", how="left_anti")


class IngestStore:
    """Store for the parsed rows, quarantined lines and file log of each delivery, committed atomically."""

    _ORIGIN = {"line_id": "bigint", "file_name": "string"}
    _LOADED = {**_ORIGIN, **TRANSFER_FIELDS}
    _QUARANTINE = {**_ORIGIN, "status": "string", "line_text": "string"}

    def __init__(self, spark: SparkSession, root: str):
        schemas = {
            "loaded": self._LOADED,
            "quarantine": self._QUARANTINE,
            "files": FILE_LOG_SCHEMA,
        }
        self.deliveries = ChangeLog(spark, root, schemas)

    def load(self, lines: DataFrame) -> None:
        """Ingest a delivery of complete files, skipping files that were already loaded."""
        if self.deliveries.runs:
            lines = filter_new_files(lines, self.deliveries.read_log("files"))
        parsed = checkpoint(parse_lines(lines))
        self.deliveries.append(
            self.deliveries.next_version,
            loaded=parsed.filter("status = 'loaded'").select(*self._LOADED),
            quarantine=parsed.filter("status IN ('bad_shape', 'bad_number')").select(
                *self._QUARANTINE
            ),
            files=lines.select("file_name").distinct(),
        )

    def loaded(self) -> DataFrame:
        return self.deliveries.read_log("loaded")

    def quarantine(self) -> DataFrame:
        return self.deliveries.read_log("quarantine")

    def outcomes(self) -> DataFrame:
        """Return every stored line with its status and, if it was loaded, its parsed values."""
        loaded = self.loaded().selectExpr(
            *self._ORIGIN, "'loaded' AS status", *TRANSFER_FIELDS
        )
        return loaded.unionByName(
            self.quarantine().drop("line_text"), allowMissingColumns=True
        )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the column types of each file from its well-formed lines.

    An integer column with missing values is inferred as 'double', matching readers without nullable integers.
    """
    map_args = ", ".join(f"'{name}', {name}" for name in TRANSFER_FIELDS)
    unpivoted = split_lines(lines).selectExpr(
        "file_name",
        f"explode(if(shape = 'ok', map({map_args}), NULL)) AS (column_name, value)",
    )
    return aggregate(
        unpivoted,
        ["file_name", "column_name"],
        n_rows="count(*)",
        n_empty="count_if(value IS NULL)",
        inferred_type=f"""CASE WHEN count_if(value RLIKE {_INTEGER_PATTERN}) = count(*) THEN 'integer'
                               WHEN count_if(value NOT RLIKE {_DECIMAL_PATTERN}) = 0 THEN 'double' ELSE 'string' END""",
    )


def daily_quality(transfers: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late-arriving transfers per day.

    A transfer is late if a later day's first transfer arrived before it. This needs only the first
    and last arrival of each day, which avoids a running maximum over all transfers.
    """
    dedup_keys = [name for name in TRANSFER_FIELDS if name != "memo"]
    arrival_stats = checkpoint(_daily_arrival_stats(transfers))
    late_cutoffs = Lookup(
        arrival_stats.select("txn_date", "overtaken_at"),
        ["txn_date"],
        CALENDAR_TABLE_BYTES,
    )
    with_cutoff = late_cutoffs.attach(transfers, "txn_id")
    deduplicated = aggregate(
        with_cutoff,
        dedup_keys,
        copies="count(*)",
        late="count_if(txn_id > overtaken_at)",
    )
    counts = aggregate(
        deduplicated,
        ["txn_date"],
        n_rows="sum(copies)",
        n_invalid=f"sum(if({validity.IS_VALID}, 0, copies))",
        n_repeats="sum(copies - 1)",
        n_late="sum(late)",
    )
    return counts.join(arrival_stats, "txn_date", "left").selectExpr(
        *counts.columns, "coalesce(days_late, 0) AS max_days_late"
    )


def _daily_arrival_stats(transfers: DataFrame) -> DataFrame:
    """Return, per day, the first ``txn_id`` of any later day and how late the day's last transfer arrived.

    The unpartitioned windows process only two rows per calendar day, regardless of transfer volume.
    """
    daily_bounds = aggregate(
        transfers.filter("txn_date IS NOT NULL"),
        ["txn_date"],
        ends="array(min(txn_id), max(txn_id))",
    )
    later_days_window = "ORDER BY bigint(txn_date) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    arrivals = daily_bounds.selectExpr(
        "txn_date", "explode(ends) AS txn_id"
    ).selectExpr(
        "txn_date",
        "max(txn_date) OVER (ORDER BY txn_id) - txn_date AS days_late",
        f"min(txn_id) OVER ({later_days_window}) AS later_id",
    )
    return aggregate(
        arrivals, ["txn_date"], overtaken_at="min(later_id)", days_late="max(days_late)"
    )
