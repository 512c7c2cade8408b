"""Text processing and tokenization on Arrow and NumPy arrays, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 2 << 20


def _chunk_spans(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return each chunk's offset and length. Texts are never split, so a chunk may exceed ``chunk_bytes`` by one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    return zip(starts.tolist(), lengths.tolist())


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for span in _chunk_spans(batch["text"], chunk_bytes):
            yield batch.slice(*span)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a kernel that returns one value per text in a chunk. Nulls are treated as empty strings."""

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts.slice(*span)) for span in _chunk_spans(texts, CHUNK_BYTES)]
        )

    return lambda text: apply_kernel(coalesce(text, lit("")))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


class Words(NamedTuple):
    """Dictionary-encoded words, in order. ``text`` indexes each word's source text and ``code`` indexes ``vocabulary``."""

    text: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts by lowercasing A to Z and splitting on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_word.all() else words.filter(is_word)
        ).dictionary_encode()
        return cls(
            pc.list_parent_indices(word_lists).to_numpy()[is_word],
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )
