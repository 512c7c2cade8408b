"""Pack documents into training sequences, grouping similar documents together.

Each document's hashed bag of tokens is randomly projected to a few dimensions. Documents are then
sorted by the Hilbert index of that point, concatenated and split into fixed-length sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fundtrail.llm import documents, tokens
from fundtrail.llm.curve import INDEX_BITS, hilbert_index, compute_curve_prefix_sums
from fundtrail.llm.words import make_text_udf
from fundtrail.settings import SEED
from fundtrail.sources.scratch import materialize

_BUCKET_BITS = 11
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ID_BYTES = tokens.ID_TYPE.itemsize
_BYTES_PER_TASK = 128 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    word_by_word: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk. Only the last sequence can be partial.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A chunk
    stores ``length`` tokens from position ``start`` in ``ids`` (little-endian uint32) and is placed at
    ``offset`` in sequence ``sequence_id``. The result does not depend on partitioning. See
    ``tokens.encoder`` for ``word_by_word``.

    Null or empty text is encoded as just ``end_id``, and long documents span multiple sequences. Ties on
    the Hilbert index are broken by document order. All rows are packed, including duplicates and rows
    with a null id. Empty input produces no chunks. Other columns are ignored.
    """
    if sequence_length < 1 or not 1 <= dimensions <= INDEX_BITS:
        raise ValueError(
            f"needs a positive sequence length and 1 to {INDEX_BITS} dimensions"
        )
    encode = tokens.encoder(docs.sparkSession, tokenizer_path, word_by_word)
    projection = np.random.default_rng(SEED).standard_normal(
        (1 << _BUCKET_BITS, dimensions), np.float32
    )
    end_bytes = tokens.pack_ids([end_id])

    def encode_and_index(texts: pa.Array) -> pa.Array:
        ids = [text_ids + end_bytes for text_ids in encode(texts)]
        columns = [
            pa.array(ids, pa.binary()),
            pa.array(compute_curve_indexes(ids, projection)),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "curve_index"])

    indexed = documents.texts(docs).withColumn(
        "found",
        make_text_udf(encode_and_index, "ids binary, curve_index bigint")("text"),
    )
    materialized = materialize(
        indexed.selectExpr(
            *documents.KEY_COLUMNS,
            "doc_id",
            "found.*",
            f"length(found.ids) DIV {_ID_BYTES} AS doc_tokens",
        ),
        compression="zstd",
    )
    with_positions = compute_curve_prefix_sums(
        materialized, _BYTES_PER_TASK // _ID_BYTES, position="doc_tokens"
    ).rows
    sequence_ids_expr = f"sequence(position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length})"
    return (
        with_positions.selectExpr("*", f"explode({sequence_ids_expr}) AS sequence_id")
        .selectExpr(
            "*", f"greatest(sequence_id * {sequence_length} - position, 0) AS start"
        )
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {sequence_length} - position, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, start * {_ID_BYTES} + 1, length * {_ID_BYTES}) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(position + start) % {sequence_length} AS offset",
            "curve_index",
        )
    )


def compute_curve_indexes(
    encoded_docs: list[bytes], projection: np.ndarray
) -> np.ndarray:
    """Compute the Hilbert index of each document.

    The square roots of a document's relative bucket frequencies form a unit vector, so each projected
    coordinate is approximately standard normal. A logistic function then spreads it across the grid.
    """
    points = np.empty((len(encoded_docs), projection.shape[1]))
    for point, packed_ids in zip(points, encoded_docs):
        ids = np.frombuffer(packed_ids, tokens.ID_TYPE)
        counts = np.bincount(
            ids * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS, minlength=len(projection)
        )
        point[:] = np.sqrt(counts, dtype=np.float32) @ projection / len(ids) ** 0.5
    bits = min(INDEX_BITS // projection.shape[1], 16)
    return hilbert_index(((1 << bits) - 1) / (1 + np.exp(-1.7 * points)), bits)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to full length unless ``n_tokens`` is a power of two."""
    concat_expr = "aggregate(array_sort(collect_list(struct(offset, ids))), X'', (ids, piece) -> concat(ids, piece.ids))"
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), expr(concat_expr).alias("ids")
    )
    pad_count_expr = f"if(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens)"
    padding_expr = (
        f"unhex(repeat('{tokens.pack_ids([pad_id]).hex()}', {pad_count_expr}))"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", f"concat(ids, {padding_expr}) AS ids"
    )
