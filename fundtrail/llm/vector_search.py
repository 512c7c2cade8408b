"""Shared vector index utilities: size-bounded pages per cell, block-wise query routing and exact top-k ranking.

A vector table has the columns ``vec_id`` and ``embedding``. Rows with a null id are dropped, as are
vectors that are null or contain a null or non-finite value. Shorter vectors are zero-padded.
Duplicate rows count once, and other columns are ignored. Integer vectors are scored in 64-bit
integers, and a score that might overflow fails the job; all others are scored in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, flatten, lit, sort_array
from pyspark.sql.types import IntegralType

from fundtrail.llm.arrays import groups, positions_in_runs, ranks_in_groups
from fundtrail.operators.joins import Lookup
from fundtrail.sources.scratch import materialize

QUERY_BLOCK_SIZE = 1024

_COMPACTION_THRESHOLD = 1 << 15
_MAX_CACHED_QUERIES = 1 << 16
# Far above the relative rounding error of a matrix product.
_ROUNDING_TOLERANCE = 1e-10


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return vectors.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    )


def infer_score_type(*tables: DataFrame) -> str:
    is_integral = all(
        isinstance(table.schema["embedding"].dataType.elementType, IntegralType)
        for table in tables
    )
    return "bigint" if is_integral else "double"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``width`` values.

    Truncation is safe because the extra values would only be multiplied by zeros.
    """
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    padded = np.zeros((len(lengths), max(width, lengths.max())), values.dtype)
    padded[np.repeat(np.arange(len(lengths)), lengths), positions_in_runs(lengths)] = (
        values
    )
    return padded[:, :width]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.float64, copy=False) @ right.astype(np.float64, copy=False).T


class Queries(NamedTuple):
    """A block of queries. ``floors`` holds each query's score threshold, below which hits can be pruned."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Queries:
        return Queries(*(column[rows] for column in self))


class TopKBuffer:
    """Accumulates the top ``k`` hits per query, breaking ties by the smaller vector id."""

    def __init__(self, k: int):
        self.k = k
        self.hits = (np.empty(0, np.int64),) * 3
        self._last = np.empty(0, np.int64)
        self._new: list[tuple[np.ndarray, ...]] = []
        self._unsettled = 0

    def offer(self, queries: Queries, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the vectors against each query and buffer the top candidates, excluding self-matches.

        The matrix product is only a prefilter, since its rounding depends on the matrix shapes. Candidates
        are rescored pairwise, so identical vectors tie exactly regardless of where they are stored.
        """
        approx_scores = inner_products(queries.vectors, vectors)
        score_dtype = (
            np.int64
            if queries.vectors.dtype.kind == vectors.dtype.kind == "i"
            else np.float64
        )
        if score_dtype is np.int64 and np.abs(approx_scores).max(initial=0) >= 2**62:
            raise OverflowError(
                "an inner product of these integer vectors does not fit 64 bits"
            )
        approx_scores[queries.ids[:, None] == ids] = -np.inf
        thresholds = queries.floors
        if len(ids) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -self.k)[:, -self.k]
            )
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(
            squared_norms(queries.vectors) * squared_norms(vectors).max()
        )
        is_candidate = (
            approx_scores
            >= np.maximum(thresholds - tolerance, np.finfo(float).min)[:, None]
        )
        if np.count_nonzero(is_candidate) > 2 * self.k * len(is_candidate):
            # Among duplicate vectors only the first k can rank, plus one in case the query itself is among them.
            is_candidate[:, _count_earlier_duplicates(ids, vectors) > self.k] = False
        rows, columns = np.nonzero(is_candidate)
        for start in range(0, len(rows), _COMPACTION_THRESHOLD):
            query_idx = rows[start : start + _COMPACTION_THRESHOLD]
            vec_idx = columns[start : start + _COMPACTION_THRESHOLD]
            scores = np.multiply(
                queries.vectors[query_idx], vectors[vec_idx], dtype=score_dtype
            ).sum(axis=1)
            self.add(queries.ids[query_idx], ids[vec_idx], scores)

    def add(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self._new.append((query_ids, vec_ids, scores))
        self._unsettled += len(scores)
        if self._unsettled > max(_COMPACTION_THRESHOLD, len(self.hits[0])):
            self.settle()

    def settle(self) -> None:
        """Compact the buffer: merge pending hits, deduplicate, and keep the top ``k`` per query."""
        query_ids, vec_ids, scores = map(np.concatenate, zip(self.hits, *self._new))
        order = np.lexsort((vec_ids, -scores, query_ids))
        query_ids = query_ids[order]
        vec_ids = vec_ids[order]
        scores = scores[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (
            (query_ids[1:] != query_ids[:-1])
            | (vec_ids[1:] != vec_ids[:-1])
            | (scores[1:] != scores[:-1])
        )
        keep_idx = np.flatnonzero(is_first)
        ranks = ranks_in_groups(query_ids[keep_idx])
        keep_idx = keep_idx[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.hits, self._last = (
            query_ids[keep_idx],
            vec_ids[keep_idx],
            scores[keep_idx],
        ), np.flatnonzero(ranks == self.k - 1)
        self._new, self._unsettled = [], 0

    def raise_floors(self, queries: Queries) -> Queries:
        """Raise each query's score threshold to its ``k``-th best score as of the last compaction."""
        if not len(self._last):
            return queries
        query_ids, _, scores = self.hits
        kth_idx = self._last[
            np.searchsorted(query_ids[self._last], queries.ids).clip(
                max=len(self._last) - 1
            )
        ]
        kth_scores = np.where(
            query_ids[kth_idx] == queries.ids, scores[kth_idx], -np.inf
        )
        return queries._replace(floors=np.maximum(queries.floors, kth_scores))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered hits as a record batch with one row per query."""
        self.settle()
        query_ids, vec_ids, scores = self.hits
        if len(query_ids):
            unique_ids, starts = np.unique(query_ids, return_index=True)
            hits = pa.StructArray.from_arrays(
                [pa.array(-scores), pa.array(vec_ids)], ["loss", "vec_id"]
            )
            yield pa.record_batch(
                {
                    "query_id": unique_ids,
                    "hits": pa.ListArray.from_arrays([*starts, len(query_ids)], hits),
                }
            )


def _count_earlier_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each row, count the smaller ids that have an identical vector."""
    _, vector_codes = np.unique(
        np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}"), return_inverse=True
    )
    unique_pairs, inverse = np.unique(
        np.c_[vector_codes, ids], axis=0, return_inverse=True
    )
    return ranks_in_groups(unique_pairs[:, 0])[inverse]


def hits_schema(kind: str) -> str:
    """Return the DDL schema for hits. Scores are negated so that an ascending sort puts the best hit first."""
    return f"query_id bigint, hits array<struct<loss: {kind}, vec_id: bigint>>"


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge the per-task top ``k`` hits into a deduplicated global top ``k`` per query."""
    merged = hits.groupBy("query_id").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )
    dedup_expr = "filter(hits, (hit, at) -> at = 0 OR hit != hits[at - 1])"
    return merged.selectExpr("query_id", f"slice({dedup_expr}, 1, {k}) AS hits")


def explode_ranked_hits(hits: DataFrame) -> DataFrame:
    return hits.selectExpr("query_id", "posexplode(hits) AS (at, hit)").selectExpr(
        "query_id", "at + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
    )


def iter_query_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Queries]:
    for batch in batches:
        for start in range(0, len(batch), QUERY_BLOCK_SIZE):
            block = batch.slice(start, QUERY_BLOCK_SIZE)
            thresholds = (
                block["floor"].to_numpy()
                if "floor" in block.column_names
                else np.full(len(block), -np.inf)
            )
            yield Queries(
                block["vec_id"].to_numpy(),
                to_matrix(block["embedding"], width),
                thresholds,
            )


class Pages(NamedTuple):
    """Materialized index pages ``(cell, part, content)``. ``crowded`` maps multi-page cells to their ``parts`` count."""

    table: DataFrame
    crowded: Lookup
    width: int

    @classmethod
    def write(
        cls,
        assignments: DataFrame,
        width: int,
        page_size: int,
        build_page: Callable[..., Any],
    ) -> Pages:
        """Hash-partition each ``cell`` by id into pages of about ``page_size`` rows and materialize them.

        A page stores the result of ``build_page(ids, vectors)``, which must consist of built-in containers of arrays.
        """
        page_counts = assignments.groupBy("cell").agg(
            expr(f"CAST(ceil(count(*) / {page_size}) AS INT) AS parts")
        )
        multi_page_cells = Lookup(
            materialize(page_counts.filter("parts > 1")), ["cell"]
        )

        def serialize_page(rows: pa.Table) -> pa.Table:
            ids = rows["vec_id"].to_numpy()
            vectors = to_matrix(rows["embedding"], width)
            _, unique_idx = np.unique(ids, return_index=True)
            if len(unique_idx) < len(ids):
                _, vector_codes = np.unique(vectors, axis=0, return_inverse=True)
                _, unique_idx = np.unique(
                    np.c_[ids, vector_codes], axis=0, return_index=True
                )
            content = pa.array(
                [pickle.dumps(build_page(ids[unique_idx], vectors[unique_idx]))]
            )
            return (
                rows.select(["cell", "part"])
                .slice(0, 1)
                .append_column("content", content)
            )

        bucketed = multi_page_cells.attach(assignments, "vec_id").withColumn(
            "part", expr("pmod(hash(vec_id), coalesce(parts, 1))")
        )
        pages = bucketed.groupBy("cell", "part").applyInArrow(
            serialize_page, "cell bigint, part int, content binary"
        )
        return cls(materialize(pages), multi_page_cells, width)

    def search(
        self,
        queries: DataFrame,
        route: Callable[[Queries], tuple[np.ndarray, ...]],
        scan: Callable[..., Any],
        k: int,
        kind: str,
    ) -> DataFrame:
        """Search the cells that ``route`` assigns to each row of a query block and return partial hits.

        Each task loads one page at a time and streams its query blocks through ``scan``, which receives the
        page, a block, a ``TopKBuffer``, and the block's slice of any additional arrays returned by ``route``.
        """
        width = self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_query_blocks(batches, width):
                rows, cells, *extras = route(block)
                for cell, indices in groups(cells):
                    columns = (
                        *block.take(rows[indices]),
                        *(extra[indices] for extra in extras),
                    )
                    yield pa.record_batch(
                        {"cell": [cell], "content": [pickle.dumps(columns)]}
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKBuffer(k)
            for _, page_rows in groupby(_iter_rows(batches), key=lambda row: row[:2]):
                *_, is_query, content = next(page_rows)
                if is_query:
                    continue
                page = pickle.loads(content.as_buffer())
                query_blocks = (
                    pickle.loads(content.as_buffer()) for *_, content in page_rows
                )
                for ids, vectors, thresholds, *extras in _coalesce_blocks(query_blocks):
                    scan(
                        page,
                        top_k.raise_floors(Queries(ids, vectors, thresholds)),
                        top_k,
                        *extras,
                    )
                    if len(top_k.hits[0]) > k * _MAX_CACHED_QUERIES:
                        yield from top_k.batches()
                        top_k = TopKBuffer(k)
            yield from top_k.batches()

        routed = queries.mapInArrow(route_queries, "cell bigint, content binary")
        blocks = self.crowded.attach(
            routed if self.crowded.is_small else materialize(routed), "content"
        ).selectExpr(
            "cell",
            "explode(sequence(0, coalesce(parts, 1) - 1)) AS part",
            "content",
            "true AS is_query",
        )
        copartitioned = (
            self.table.withColumn("is_query", lit(False))
            .unionByName(blocks)
            .repartition("cell", "part")
        )
        return copartitioned.sortWithinPartitions(
            "cell", "part", "is_query"
        ).mapInArrow(search_partition, hits_schema(kind))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(batch[name].tolist() for name in ("cell", "part", "is_query")),
            batch["content"],
        )


def _coalesce_blocks(
    blocks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small columnar blocks so that each matrix product covers many rows."""
    pending, row_count = [], 0
    for block in blocks:
        if pending and row_count + len(block[0]) > QUERY_BLOCK_SIZE:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, row_count = [], 0
        pending.append(block)
        row_count += len(block[0])
    if pending:
        yield tuple(map(np.concatenate, zip(*pending)))
