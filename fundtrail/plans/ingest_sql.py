"""DuckDB SQL equivalents of the ingest jobs."""

_INVALID_REASON = """CASE WHEN from_acct IS NULL OR to_acct IS NULL THEN 'missing_account'
    WHEN txn_date IS NULL THEN 'missing_date'
    WHEN txn_time IS NULL OR NOT regexp_full_match(txn_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      OR try_cast(split_part(txn_time, ':', 1) AS INT) > 23
      OR try_cast(split_part(txn_time, ':', 2) AS INT) > 59
      OR try_cast(split_part(txn_time, ':', 3) AS INT) > 59 THEN 'bad_time'
    WHEN txn_amt IS NULL OR NOT isfinite(txn_amt) OR txn_amt < 0 THEN 'bad_amount' END"""


def valid_transfers_sql(source: str) -> str:
    """Build a subquery that selects valid transfers and adds their hour, minute, second and timestamp."""
    return f"""(
        SELECT *, try_cast(split_part(txn_time, ':', 1) AS INT) AS hh,
               try_cast(split_part(txn_time, ':', 2) AS INT) AS mm,
               try_cast(split_part(txn_time, ':', 3) AS INT) AS ss,
               TIMESTAMP '2024-01-01' + to_days(txn_date) + to_seconds(hh * 3600 + mm * 60 + ss) AS txn_ts
        FROM {source} WHERE {_INVALID_REASON} IS NULL)"""


VALID_TRANSFERS = valid_transfers_sql("transfers")

INVALID_TRANSFERS = f"SELECT txn_id, {_INVALID_REASON} AS reason FROM transfers WHERE reason IS NOT NULL"

_FIELD_NAMES = [
    "from_acct",
    "to_acct",
    "txn_date",
    "txn_time",
    "txn_amt",
    "currency_type",
    "is_self_txn",
    "memo",
]
_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_FIELD_NAMES)) + "$"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(starts_with(f.{name}, '"'), replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _FIELD_NAMES
)
_PARSED_FIELDS = f"""(
    SELECT line_id, file_name, well_shaped, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_matches(text, '{_LINE_PATTERN}') AS well_shaped, regexp_extract(text, '{_LINE_PATTERN}', {_FIELD_NAMES}) AS f
          FROM (SELECT *, regexp_replace(line_text, '\\r$', '') AS text FROM transfer_lines)
          WHERE text NOT IN ('', '{",".join(_FIELD_NAMES)}')))"""
_FIELD_TYPES = {
    **dict.fromkeys(_FIELD_NAMES, "VARCHAR"),
    "txn_date": "INT",
    "txn_amt": "DOUBLE",
}
_TYPED_FIELDS = [
    f"if(status = 'loaded', try_cast({name} AS {dtype}), NULL) AS {name}"
    for name, dtype in _FIELD_TYPES.items()
]

LOADED_LINES = f"""
    SELECT line_id, file_name, status, {", ".join(_TYPED_FIELDS)}
    FROM (SELECT *, CASE WHEN NOT well_shaped THEN 'bad_shape'
                         WHEN NOT regexp_full_match(txn_date, '{_INTEGER_PATTERN}')
                           OR (txn_date IS NOT NULL AND try_cast(txn_date AS INT) IS NULL)
                           OR NOT regexp_full_match(txn_amt, '{_DECIMAL_PATTERN}') THEN 'bad_number'
                         ELSE 'loaded' END AS status
          FROM {_PARSED_FIELDS})"""

FILE_COLUMN_TYPES = f"""
    SELECT file_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_empty,
           CASE WHEN n_empty = 0 AND bool_and(regexp_full_match(value, '{_INTEGER_PATTERN}')) THEN 'integer'
                WHEN coalesce(bool_and(regexp_full_match(value, '{_DECIMAL_PATTERN}')), true) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, unnest({_FIELD_NAMES}) AS column_name, unnest([{", ".join(_FIELD_NAMES)}]) AS value
          FROM {_PARSED_FIELDS} WHERE well_shaped)
    GROUP BY file_name, column_name"""

DAILY_FEED_QUALITY = f"""
    SELECT txn_date, count(*) AS n_rows, count({_INVALID_REASON}) AS n_invalid, count(*) FILTER (copy_no > 1) AS n_repeats,
           count(*) FILTER (lateness > 0) AS n_late, max(lateness) AS max_days_late
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(_FIELD_NAMES[:-1])} ORDER BY txn_id) AS copy_no,
                 coalesce(max(txn_date) OVER (ORDER BY txn_id) - txn_date, 0) AS lateness
          FROM transfers)
    GROUP BY txn_date"""
