"""Rank documents for text queries using exact BM25 search with integer scores.

The inverted index is a materialized table with one row per shard. Each task builds shards from its own
input partition, so no text or postings are shuffled. Queries are sent to every shard in blocks, in two
passes: one to compute corpus-wide document frequencies and one to search. The top hits from each shard
are then merged.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from fundtrail.llm import documents, postings
from fundtrail.llm.max_score import find_top_k_documents
from fundtrail.llm.words import Words, flatten_bytes, iter_text_chunks, make_text_udf
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup
from fundtrail.sources.schemas import to_ddl
from fundtrail.sources.scratch import materialize

SHARD_BYTES = 24 << 20
QUERY_TERMS_PER_BLOCK = 1 << 16

# Per-document overhead counted toward the shard size, in addition to the text.
_BYTES_PER_DOCUMENT = 16
_SHARD_FIELDS = {
    "terms": "string",
    **dict.fromkeys(["doc_orders", "norms", *postings.STORED_DTYPES], "binary"),
}
_SPACE = ord(" ")
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring, with ``k1`` in tenths and ``b`` in percent. All divisions round down.

    In a corpus of ``N`` documents and ``L`` total terms, a document of ``n`` terms has the length norm
    ``m = 100 - b + b * n * N / L``. A term with term frequency ``tf`` and document frequency ``df`` adds
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf / (1000 * tf + k1 * m))`` to its score.
    """

    k1: int = 12
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("needs k1 >= 0 and 0 <= b <= 100")

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        return (
            100 - self.b + self.b * n_documents * doc_lengths.astype(object) // n_terms
        ).astype(np.int64)

    def impact(
        self, norms: np.ndarray, doc_indices: np.ndarray, tf: np.ndarray
    ) -> np.ndarray:
        tf = tf.astype(np.int64, copy=False)
        return 10**9 * tf // (1000 * tf + self.k1 * norms[doc_indices])


class LexicalIndex(NamedTuple):
    shards: DataFrame
    n_documents: int
    ranking: Bm25

    @classmethod
    def build(
        cls, docs: DataFrame, ranking: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
    ) -> LexicalIndex:
        """Index the full text of every document, in shards of about ``shard_bytes`` of text.

        A document is never split across shards. Texts that are null or have no terms are not counted and
        never match. Rows are not deduplicated, so a duplicated row counts twice and can be returned twice.
        Other columns are ignored.
        """
        texts = documents.texts(docs).select("doc_order", "text")
        doc_lengths = texts.select(
            make_text_udf(_count_terms, "bigint")("text").alias("n")
        )
        n_documents, n_terms = doc_lengths.selectExpr(
            "count_if(n > 0)", "sum(n)"
        ).first()
        build_shards = partial(
            _build_shards, ranking, n_documents, n_terms, shard_bytes
        )
        return cls(
            materialize(texts.mapInArrow(build_shards, to_ddl(_SHARD_FIELDS))),
            n_documents,
            ranking,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` documents for each query's ``text`` as ``item_id``, ``rank``, ``doc_id``, ``score``.

        Only positive scores are returned, so a query with no indexed terms, or an empty index, yields no rows.
        Ties are broken by ascending ``doc_id``, nulls last. Each term counts once per query, regardless of text
        length. Rows with the same ``item_id``, which may be null, form one query. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_terms = _build_query_blocks(queries)
        block_terms = aggregate(query_terms, ["block"], asked="collect_set(term)")
        doc_freqs = self._meet(block_terms, "terms", "df").mapInArrow(
            _count_document_frequencies, "block int, term string, df bigint"
        )
        idf_expr = f"floor(1000 * ln({2 * self.n_documents + 2}D / (2 * sum(df) + 1)))"
        idf_weights = aggregate(doc_freqs, ["block", "term"], weight=idf_expr).filter(
            "weight > 0"
        )

        weighted_terms = query_terms.join(idf_weights, ["block", "term"])
        query_blocks = aggregate(
            weighted_terms,
            ["block"],
            asked="collect_list(struct(item_id, term, weight))",
        )
        hit_fields = {
            "item_id": dict(query_terms.dtypes)["item_id"],
            "doc_order": "bigint",
            "score": "bigint",
        }
        hits = self._meet(query_blocks, *_SHARD_FIELDS).mapInArrow(
            partial(_search_shards, self.ranking, k), to_ddl(hit_fields)
        )
        top_hits = top_n_per_group(
            hits, ["item_id"], "score DESC, doc_order", k, "rank"
        )
        return top_hits.selectExpr(
            "item_id",
            "rank",
            f"nullif(doc_order, {documents.NULL_ID_SENTINEL}L) AS doc_id",
            "score",
        )

    def _meet(self, query_blocks: DataFrame, *columns: str) -> DataFrame:
        """Join the selected columns of every shard with every query block, broadcasting the blocks if small."""
        query_blocks = materialize(query_blocks)
        (max_block,) = query_blocks.selectExpr("coalesce(max(block), 0)").first()
        shards = self.shards.selectExpr(
            *columns,
            "hash(doc_orders) AS shard",
            f"explode(sequence(0, {max_block})) AS block",
        )
        return Lookup(query_blocks, ["block"]).attach(shards, "shard", how="inner")


def _build_query_blocks(queries: DataFrame) -> DataFrame:
    """Return the distinct terms of each query, assigning all terms of a query to the same ``block``."""
    terms = explode(
        make_text_udf(_list_terms, "array<string>")(col("text").cast("string"))
    )
    query_terms = materialize(queries.select("item_id", terms.alias("term")).distinct())
    n_blocks = max(ceil(query_terms.count() / QUERY_TERMS_PER_BLOCK), 1)
    return query_terms.selectExpr("*", f"pmod(hash(item_id), {n_blocks}) AS block")


def _replace_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes with separators replaced by spaces, and the offsets of the texts."""
    data, lengths = flatten_bytes(texts)
    return (
        np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8),
        np.r_[0, np.cumsum(lengths)],
    )


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = _replace_separators(texts)
    return Words.of(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
        )
    )


def _list_terms(texts: pa.Array) -> pa.Array:
    terms = _tokenize(texts)
    offsets = np.searchsorted(terms.text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, terms.vocabulary.take(terms.code).cast(pa.string())
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = _replace_separators(texts)
    is_boundary = np.r_[True, data == _SPACE]
    is_boundary[offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(is_boundary[:-1] & (data != _SPACE)), offsets
            )
        )
    )


class _InvertedChunk(NamedTuple):
    """Postings for a chunk of texts, using chunk-local term ids and document indices."""

    doc_orders: np.ndarray
    vocabulary: pa.Array
    term: np.ndarray
    doc: np.ndarray
    tf: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _InvertedChunk:
        terms = _tokenize(chunk["text"])
        term_doc_keys, tf = np.unique(
            terms.code.astype(np.int64) * len(chunk) + terms.text, return_counts=True
        )
        columns = (
            column.astype(np.int32)
            for column in (*np.divmod(term_doc_keys, len(chunk)), tf)
        )
        return cls(chunk["doc_order"].to_numpy().copy(), terms.vocabulary, *columns)

    @classmethod
    def merge(cls, chunks: list[_InvertedChunk]) -> _InvertedChunk:
        """Merge chunks, renumbering documents by ``doc_order`` and sorting postings by term and document."""
        vocabulary = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        doc_orders = np.concatenate([chunk.doc_orders for chunk in chunks])
        term_mappings = np.split(
            vocabulary.indices.to_numpy(),
            np.cumsum([len(chunk.vocabulary) for chunk in chunks]),
        )
        doc_ranks = np.argsort(np.argsort(doc_orders)).astype(np.int32)
        doc_mappings = np.split(
            doc_ranks, np.cumsum([len(chunk.doc_orders) for chunk in chunks])
        )
        term_ids = np.concatenate(
            [mapping[chunk.term] for chunk, mapping in zip(chunks, term_mappings)]
        )
        doc_indices = np.concatenate(
            [mapping[chunk.doc] for chunk, mapping in zip(chunks, doc_mappings)]
        )
        order = np.argsort(term_ids.astype(np.int64) * len(doc_orders) + doc_indices)
        tf = np.concatenate([chunk.tf for chunk in chunks])
        return cls(
            np.sort(doc_orders),
            vocabulary.dictionary,
            term_ids[order],
            doc_indices[order],
            tf[order],
        )


def _invert_batches(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[_InvertedChunk]:
    buffer, buffered_bytes = [], 0
    for chunk in iter_text_chunks(batches, shard_bytes // 8 + 1):
        buffer.append(_InvertedChunk.of(chunk))
        buffered_bytes += chunk["text"].nbytes + _BYTES_PER_DOCUMENT * len(chunk)
        if buffered_bytes >= shard_bytes:
            merged = _InvertedChunk.merge(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield _InvertedChunk.merge(buffer)


def _build_shards(
    ranking: Bm25,
    n_documents: int,
    n_terms: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_orders, vocabulary, term_ids, doc_indices, tf in _invert_batches(
        batches, shard_bytes
    ):
        if len(term_ids):
            norms = ranking.norms(
                np.bincount(doc_indices, tf, len(doc_orders)).astype(np.int64),
                n_documents,
                n_terms,
            )
            compressed = postings.compress_postings(
                term_ids, doc_indices, tf, partial(ranking.impact, norms)
            )
            buffers = {
                "doc_orders": doc_orders.tobytes(),
                "norms": norms.tobytes(),
                **compressed,
            }
            terms = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, len(vocabulary)], vocabulary.cast(pa.string())
                ),
                " ",
            )
            yield pa.record_batch(
                {"terms": terms, **{name: [buffer] for name, buffer in buffers.items()}}
            )


def _iter_shard_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _lookup_terms(
    shard: pa.StructScalar, distinct_terms: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the shard-local ids and values of the given terms that occur in the shard."""
    vocabulary = pc.split_pattern(shard["terms"], " ").values
    term_ids = np.flatnonzero(pc.is_in(vocabulary, distinct_terms))
    return term_ids, vocabulary.take(term_ids)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pair in _iter_shard_block_pairs(batches):
        term_ids, terms = _lookup_terms(pair, pair["asked"].values)
        doc_freqs = np.frombuffer(pair["df"].as_buffer(), postings.STORED_DTYPES["df"])[
            term_ids
        ].astype(np.int64)
        yield pa.record_batch(
            {
                "block": pa.repeat(pair["block"], len(doc_freqs)),
                "term": terms,
                "df": doc_freqs,
            }
        )


def _search_shards(
    ranking: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in _iter_shard_block_pairs(batches):
        query_terms = pair["asked"].values
        term_ids, terms = _lookup_terms(pair, query_terms.field("term").unique())
        query_terms = query_terms.filter(pc.is_in(query_terms.field("term"), terms))
        encoded_ids = query_terms.field("item_id").dictionary_encode(
            null_encoding="encode"
        )
        query_columns = (
            encoded_ids.indices,
            pc.index_in(query_terms.field("term"), terms),
            query_terms.field("weight"),
        )

        doc_orders, norms = (
            np.frombuffer(pair[name].as_buffer(), np.int64)
            for name in ("doc_orders", "norms")
        )
        compressed = {
            name: np.frombuffer(pair[name].as_buffer(), dtype)
            for name, dtype in postings.STORED_DTYPES.items()
        }
        shard = postings.Postings(
            compressed, term_ids, len(norms), partial(ranking.impact, norms)
        )
        for hits in find_top_k_documents(
            shard, *(np.asarray(column, np.int64) for column in query_columns), k
        ):
            item_ids = encoded_ids.dictionary.take(hits.query)
            yield pa.record_batch(
                {
                    "item_id": item_ids,
                    "doc_order": doc_orders[hits.doc],
                    "score": hits.score,
                }
            )
