"""Document keys and helpers for passing the caller's columns through an operator.

A document is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. Ids
may be duplicated or null. Rows with the same id and text count as one document. Documents are
ordered by id, nulls last, and then by a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

KEY_COLUMNS = ["doc_order", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1

_TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"
_DOC_ORDER_EXPR = f"coalesce(CAST(doc_id AS BIGINT), {NULL_ID_SENTINEL}L) AS doc_order"
_TEXT_HASH_EXPR = f"xxhash64({_TEXT_EXPR}) AS text_hash"


def texts(docs: DataFrame) -> DataFrame:
    """Select each row's key, id and text. Other columns are dropped to avoid collisions with internal ones."""
    return docs.selectExpr(
        _DOC_ORDER_EXPR,
        _TEXT_HASH_EXPR,
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{_TEXT_EXPR} AS text",
    )


def wrap_rows(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select the key and nest all columns in the struct ``row``. Use ``with_text=False`` to key metadata by id only."""
    return docs.selectExpr(
        _DOC_ORDER_EXPR,
        _TEXT_HASH_EXPR if with_text else "0 AS text_hash",
        "struct(*) AS row",
    )


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and add ``results``, replacing any columns with the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")
