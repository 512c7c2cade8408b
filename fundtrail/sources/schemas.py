"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

# The fields of an incoming transfer file, in header order.
TRANSFER_FIELDS: Schema = {
    "from_acct": "string",
    "to_acct": "string",
    "txn_date": "int",
    "txn_time": "string",
    "txn_amt": "double",
    "currency_type": "string",
    "is_self_txn": "string",
    "memo": "string",
}

TABLES: Mapping[str, Schema] = {
    "transfers": {"txn_id": "bigint", **TRANSFER_FIELDS},
    "transfer_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "alert_accts": {"acct": "string", "alert_day": "int"},
    "safe_accts": {"acct": "string"},
    "predict_requests": {"request_pos": "bigint", "acct": "string", "label": "int"},
    "fx_rates": {
        "base_ccy": "string",
        "quote_ccy": "string",
        "rate_date": "date",
        "rate": "double",
    },
    "submissions": {
        "submission_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "public_f1": "double",
    },
    "submission_rows": {"submission_id": "bigint", "acct": "string", "label": "int"},
    "round_scores": {
        "run_id": "bigint",
        "round_no": "int",
        "acct": "string",
        "held_out": "boolean",
        "score": "double",
    },
    "acct_embeddings": {"acct": "string", "embedding": "array<float>"},
    "model_weights": {
        "layer": "string",
        "n_out": "int",
        "n_in": "int",
        "weights": "array<double>",
        "bias": "array<double>",
    },
}

# Vectors may be stored with more precision than is declared.
_WIDENED_TYPES = {"array<float>": "array<double>"}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unexpected type or shape."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Validate column names and types without scanning any data, and select the declared columns."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) not in (dtype, _WIDENED_TYPES.get(dtype, dtype))
    ]
    if errors:
        raise SchemaError(f"{source}: column " + "; column ".join(errors))
    return df if list(actual_types) == list(schema) else df.select(*schema)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{to_ddl(schema)}>) AS row) WHERE false"
    )
