"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc_order",
    "text_hash",
    "key",
    "score",
    "copies",
    "position",
    "fingerprint",
    "lines",
    "rate",
)


def make_random_words(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = np.random.default_rng(seed)
    return [
        "".join(rng.choice(list(alphabet), rng.integers(2, 8)))
        for _ in range(num_words)
    ]


def make_random_text(
    rng: np.random.Generator, vocabulary: Sequence[str], num_words: int
) -> str:
    return " ".join(rng.choice(vocabulary, num_words))


LONG_TEXT = make_random_text(
    np.random.default_rng(0), make_random_words(500, seed=99), 80_000
)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "A row without an id"),
    (9004, "The same row twice"),
    (9004, "The same row twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-7, "Ünïcödé ẞ İ 漢字 🙂 no break\x00nul"),
    (9006, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def brute_force_top_k(
    vectors: dict[int, Sequence], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return each query's exact top ``k`` neighbors by dot product as ``(query_id, rank, vec_id, score)``."""
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()))
    hits = []
    for query_id in query_ids:
        scores = (embeddings * np.array(vectors[query_id])).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        hits += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(hits)
