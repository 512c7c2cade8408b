"""Streaming ingestion of raw transfer files from an input directory."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import validity
from fundtrail.operators import feed
from fundtrail.operators.grouping import aggregate
from fundtrail.sources import files
from fundtrail.sources.schemas import TRANSFER_FIELDS

_ENCODED_PREFIX = "file-"
_UNREADABLE_GLOB = "{_*,.*,*:*}"


def encode_file_name(file_name: str) -> str:
    """Reversibly encode any ``file_name`` so that Spark can list and open the file."""
    return _ENCODED_PREFIX + quote(file_name, safe="").replace(".", "%2E")


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    encoded_names: bool = False,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Return a stream of ``file_name`` and ``line_text``. Files must be fully written when they appear.

    Spark ignores subdirectories and names that start with a dot or an underscore, so an input
    directory containing either raises ValueError.
    """
    if unreadable_name := files.find_first_match(
        spark, files.require_path(spark, input_dir), _UNREADABLE_GLOB
    ):
        raise ValueError(
            f"Spark cannot read {unreadable_name!r} in {input_dir}; deliver files under their inbox_name"
        )
    if files.has_subfolders(spark, input_dir):
        raise ValueError(
            f"Spark cannot read the folders in {input_dir}; deliver files under their inbox_name"
        )
    reader = spark.readStream.schema("line_text string").option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The name is percent-encoded. Escape literal plus signs so that url_decode does not turn them into spaces.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    if encoded_names:
        file_name_expr = (
            f"url_decode(substr({file_name_expr}, {len(_ENCODED_PREFIX) + 1}))"
        )
    return reader.text(input_dir, lineSep="\n").selectExpr(
        f"{file_name_expr} AS file_name", "line_text"
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line an ``outcome``: 'appended', 'skipped', or 'quarantined' with its ``reason`` and raw text."""
    reason_expr = f"CASE status WHEN 'skipped' THEN NULL WHEN 'loaded' THEN {validity.INVALID_REASON} ELSE status END"
    outcome_expr = "CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN status = 'skipped' THEN status ELSE 'appended' END"
    return (
        feed.parse_lines(lines_df)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "file_name",
            *TRANSFER_FIELDS,
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            f"{outcome_expr} AS outcome",
        )
    )


def file_report(classified_df: DataFrame) -> DataFrame:
    """Summarize each file's line counts by outcome and the date range of its appended transfers."""
    return aggregate(
        classified_df,
        ["file_name"],
        n_lines="count(*)",
        n_skipped="count_if(outcome = 'skipped')",
        n_bad_shape="count_if(reason = 'bad_shape')",
        n_bad_number="count_if(reason = 'bad_number')",
        n_invalid="count_if(reason NOT IN ('bad_shape', 'bad_number'))",
        n_appended="count_if(outcome = 'appended')",
        first_day="min(txn_date) FILTER (WHERE outcome = 'appended')",
        last_day="max(txn_date) FILTER (WHERE outcome = 'appended')",
    )
