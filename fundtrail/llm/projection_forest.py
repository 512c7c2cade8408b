"""Approximate maximum inner product search using a forest of random projection trees.

Each tree level splits its nodes at the median along a random direction (Dasgupta and Freund, 2008).
A query traverses all trees using a single priority queue of unexplored branches, and the vectors in
the first leaves it visits are reranked by exact score. An extra coordinate maps the vectors onto a
sphere, where a larger inner product means a smaller distance.

All trees share their top levels (the trunk), which partition the table into cells of bounded size. Each
vector is therefore stored once, in its cell, and leaves only hold references to it. A query is routed once
to each cell containing leaves it probes, and a vector that appears in several of those leaves is scored once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, collect_list

from fundtrail.llm import vector_search
from fundtrail.llm.arrays import groups
from fundtrail.llm.sampling import hash_sample
from fundtrail.llm.vector_search import (
    Pages,
    Queries,
    TopKBuffer,
    to_matrix,
    squared_norms,
)
from fundtrail.settings import SEED
from fundtrail.sources import files
from fundtrail.sources.scratch import materialize

_ROWS_PER_MEDIAN = 16
_LEAF_GROWTH_FACTOR = 4
_INITIAL_LEAF_BUDGET = 1024
_TRIALS_PER_TASK = 64
_QUERIES_PER_MATMUL = 64
_DENSITY_THRESHOLD = 0.25
# Well above the relative rounding error of a matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10


class Page(NamedTuple):
    """A page of vectors from one cell. Leaf ``n`` contains the rows ``members[bounds[n] : bounds[n + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    def candidates(self, leaves: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(self.ids), bool)
        for start, end in zip(
            self.bounds[leaves].tolist(), self.bounds[leaves + 1].tolist()
        ):
            is_member[self.members[start:end]] = True
        return np.flatnonzero(is_member)


class Trees(NamedTuple):
    """Random projection trees, with one direction per tree and level and one split threshold per node.

    All trees share the first tree's top ``trunk`` levels. At levels too deep to fit per node from the sample,
    nodes use the medians of their deepest fitted ancestor. This bounds the model size regardless of depth.
    """

    directions: np.ndarray
    splits: np.ndarray
    fitted_levels: int
    longest: float
    trunk: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_trees: int,
        depth: int,
        max_norm: float,
        trunk_depth: int = 0,
    ) -> Trees:
        directions = np.random.default_rng(SEED).standard_normal(
            (num_trees, depth, sample.shape[1] + 1)
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        directions[:, :trunk_depth] = directions[0, :trunk_depth]
        fitted_levels = min(
            depth, max(len(sample) // _ROWS_PER_MEDIAN, 1).bit_length() - 1
        )
        trees = cls(
            directions,
            np.zeros((num_trees, depth, 1 << fitted_levels)),
            fitted_levels,
            max_norm,
            trunk_depth,
        )
        augmented = trees.lift(sample)
        for tree in range(num_trees):
            node = np.zeros(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ augmented.T):
                ancestor = node >> max(level - fitted_levels, 0)
                for node_id, members in groups(ancestor):
                    trees.splits[tree, level, node_id] = np.median(projections[members])
                node = 2 * node + (projections > trees.splits[tree, level, ancestor])
        trees.splits[:, :trunk_depth] = trees.splits[0, :trunk_depth]
        return trees

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def leaf_count(self) -> int:
        return len(self.directions) << self.depth

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors.astype(np.float64) / self.longest
        return np.c_[scaled, np.sqrt((1 - squared_norms(scaled)).clip(min=0))]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        augmented = self.lift(vectors)
        trees = np.arange(len(self.directions))
        node = np.zeros((len(vectors), len(trees)), np.int64)
        for level in range(self.depth):
            splits = self.splits[
                trees, level, node >> max(level - self.fitted_levels, 0)
            ]
            is_above = augmented @ self.directions[:, level].T > splits
            node = 2 * node + (is_above[:, :1] if level < self.trunk else is_above)
        return trees << self.depth | node

    def in_cells(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's cell and its local index within that cell."""
        levels = self.depth - self.trunk
        tree, node = np.divmod(leaves, 1 << self.depth)
        return node >> levels, tree << levels | node % (1 << levels)

    def page(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the ``Page`` fields for a batch of vectors from one cell."""
        _, leaves = self.in_cells(self.leaves_of(vectors))
        members = np.argsort(leaves, axis=None, kind="stable") // leaves.shape[1]
        sizes = np.bincount(leaves.ravel(), minlength=self.leaf_count >> self.trunk)
        return (
            ids,
            vectors,
            members.astype(np.min_scalar_type(len(ids))),
            np.r_[0, np.cumsum(sizes)],
        )

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by the sum of squared margins of the splits the query must cross."""
        query = query.astype(np.float64)
        depth = self.depth
        get_split = self.splits.item
        projections = (
            self.directions[:, :, :-1] @ (query / (np.linalg.norm(query) or 1))
        ).tolist()
        shifts = [max(level - self.fitted_levels, 0) for level in range(depth)]
        queue = [(0.0, tree, 0, 0) for tree in range(len(projections))]
        while queue:
            cost, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                margin = projections[tree][level] - get_split(
                    tree, level, node >> shifts[level]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (cost + margin * margin, tree, level + 1, node ^ 1)
                )
            yield tree << depth | node

    def route(
        self, queries: Queries, leaves: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (query row, cell) pairs covering each query's first ``leaves`` leaves, with a leaf bitmask each."""
        cells, local_leaves = self.in_cells(
            np.array(
                [list(islice(self.walk(query), leaves)) for query in queries.vectors]
            )
        )
        pairs, pair_idx = np.unique(
            np.arange(len(cells))[:, None] << self.trunk | cells, return_inverse=True
        )
        leaf_mask = np.zeros((len(pairs), self.leaf_count >> self.trunk), bool)
        leaf_mask[pair_idx.ravel(), local_leaves.ravel()] = True
        return *np.divmod(pairs, 1 << self.trunk), np.packbits(leaf_mask, axis=1)

    def steps_to(self, query: np.ndarray, vectors: np.ndarray, limit: int) -> list[int]:
        """Return the number of leaves probed to reach each vector, or ``limit + 1`` if it exceeds ``limit``."""
        leaf_ranks = {
            leaf: rank for rank, leaf in enumerate(islice(self.walk(query), limit), 1)
        }
        return [
            min(leaf_ranks.get(leaf, limit + 1) for leaf in leaves)
            for leaves in self.leaves_of(vectors).tolist()
        ]


def _filter_searchable(vectors: DataFrame) -> DataFrame:
    return vector_search.filter_valid_vectors(vectors).filter(
        "exists(embedding, x -> x != 0)"
    )


def rerank(
    fields: tuple[np.ndarray, ...],
    queries: Queries,
    best: TopKBuffer,
    wanted: np.ndarray,
) -> int:
    """Score the candidates in each query's ``wanted`` leaves and pass the top ones to ``best``.

    Return the number of candidates scored.
    """
    page, num_scored = Page(*fields), 0
    vectors = page.vectors.astype(np.float64)
    query_vectors = queries.vectors.astype(np.float64)
    tolerances = _ROUNDING_TOLERANCE * np.sqrt(
        squared_norms(query_vectors) * squared_norms(vectors).max()
    )
    for row, (indices, scores) in enumerate(
        _score_candidates(page, vectors, queries.ids, query_vectors, wanted)
    ):
        num_scored += len(indices)
        if len(indices) > best.k:
            indices = indices[
                scores
                >= max(np.partition(scores, -best.k)[-best.k], queries.floors[row])
                - tolerances[row]
            ]
        if len(indices):
            best.offer(
                queries.take(slice(row, row + 1)),
                page.ids[indices],
                page.vectors[indices],
            )
    return num_scored


def _score_candidates(
    page: Page,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    wanted: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate indices in the page and their approximate scores.

    When candidates cover much of the page, copying them costs more than scoring the whole page for several
    such queries in one matrix multiplication and selecting from the result. Both paths yield the same candidates.
    """
    for rows in batched(range(len(query_ids)), _QUERIES_PER_MATMUL):
        candidates = {
            row: page.candidates(np.flatnonzero(np.unpackbits(wanted[row])))
            for row in rows
        }
        dense_rows = [
            row
            for row in rows
            if len(candidates[row]) > _DENSITY_THRESHOLD * len(vectors)
        ]
        scores = dict(zip(dense_rows, query_vectors[dense_rows] @ vectors.T))
        for row, indices in candidates.items():
            indices = indices[page.ids.take(indices) != query_ids[row]]
            yield indices, (
                scores[row].take(indices)
                if row in scores
                else vectors.take(indices, axis=0) @ query_vectors[row]
            )


@dataclass(frozen=True)
class ProjectionForest:
    """An index over a DataFrame of vectors. Zero vectors and invalid rows (see ``vector_search``) are excluded."""

    trees: Trees
    pages: Pages
    members: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 8,
        leaf_size: int = 512,
        fit_rows: int = 32768,
        cell_size: int = 8192,
    ) -> ProjectionForest:
        """Fit the splits on at most ``fit_rows`` vectors, then index all searchable rows.

        The trunk partitions the data into cells with a target size of ``cell_size``. Larger cells give the trees
        more independent levels, so queries need to probe fewer leaves. Oversized cells are split into multiple pages.
        """
        vectors = _filter_searchable(vectors)
        sq_norm_expr = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
        num_rows, dim, max_norm = vectors.selectExpr(
            "count(*)",
            "coalesce(max(size(embedding)), 1)",
            f"sqrt(max({sq_norm_expr}))",
        ).first()
        depth, trunk_depth = (
            math.ceil(math.log2(max(num_rows / size, 1)))
            for size in (leaf_size, max(cell_size, leaf_size))
        )
        sample = to_matrix(
            hash_sample(vectors, ["vec_id"], fit_rows, num_rows).toArrow()["embedding"],
            dim,
        )
        model = Trees.fit(
            sample, trees if depth else 1, depth, max_norm or 1.0, trunk_depth
        )

        @arrow_udf("bigint")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                model.in_cells(model.leaves_of(to_matrix(embeddings, dim))[:, 0])[0]
            )

        members = materialize(
            vectors.withColumn("cell", assign_cells("embedding")),
            **files.UNCOMPRESSED_OPTIONS,
        )
        return cls(
            model,
            Pages.write(members, dim, 2 * cell_size, model.page),
            members.drop("cell"),
        )

    def search(self, queries: DataFrame, k: int, leaves: int) -> DataFrame:
        """Probe ``leaves`` leaves per query and return the top ``k`` hits.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Queries with too few
        hits are retried with more leaves until they have ``k`` hits or run out of candidates. A query's own id
        is excluded, and ties are broken by the smaller id. The result is empty if either input is.
        """
        if k < 1 or leaves < 1:
            raise ValueError("k and the number of leaves must be positive")
        queries = _filter_searchable(queries)
        score_type = vector_search.infer_score_type(queries, self.members)
        hits = self.pages.search(
            queries, partial(self.trees.route, leaves=leaves), rerank, k, score_type
        )
        hits = vector_search.merge_hits(hits, k)
        if leaves >= self.trees.leaf_count:
            return vector_search.explode_ranked_hits(hits)
        complete_df = materialize(hits.filter(f"size(hits) = {k}"))
        retry_df = materialize(
            queries.join(
                complete_df.selectExpr("query_id AS vec_id"), "vec_id", "left_anti"
            )
        )
        if retry_df.isEmpty():
            return vector_search.explode_ranked_hits(complete_df)
        return vector_search.explode_ranked_hits(complete_df).union(
            self.search(retry_df, k, leaves * _LEAF_GROWTH_FACTOR)
        )

    def leaves_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.95, trials: int = 256
    ) -> int:
        """Estimate the leaves needed to reach ``recall`` by comparing up to ``trials`` queries against brute force."""
        queries = _filter_searchable(queries)
        sample = hash_sample(queries, ["vec_id"], trials, queries.count()).toArrow()
        ids = sample["vec_id"].to_numpy()
        dim = self.pages.width
        sample_queries = Queries(
            ids, to_matrix(sample["embedding"], dim), np.full(len(ids), -np.inf)
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKBuffer(k)
            for block in vector_search.iter_query_blocks(batches, dim):
                top_k.offer(
                    top_k.raise_floors(sample_queries), block.ids, block.vectors
                )
            yield from top_k.batches()

        schema = vector_search.hits_schema(
            vector_search.infer_score_type(queries, self.members)
        )
        hits = vector_search.merge_hits(
            self.members.mapInArrow(search_brute_force, schema), k
        )
        # Small enough to broadcast: at most k rows per sampled query.
        ground_truth = broadcast(
            vector_search.explode_ranked_hits(hits).select("query_id", "vec_id")
        )
        neighbors = (
            self.members.join(ground_truth, "vec_id")
            .select("query_id", "vec_id", "embedding")
            .distinct()
        )
        neighbors = materialize(
            neighbors.groupBy("query_id").agg(
                collect_list("embedding").alias("nearest")
            )
        )
        limit = _INITIAL_LEAF_BUDGET
        while (
            leaves := self._walked_for(recall, sample_queries, neighbors, limit)
        ) > limit:
            limit *= _LEAF_GROWTH_FACTOR
        return leaves

    def _walked_for(
        self, recall: float, sample_queries: Queries, neighbors: DataFrame, limit: int
    ) -> int:
        """Return the ``recall`` quantile of the number of leaves probed to reach each true neighbor.

        The traversal runs on executors and stops after ``limit`` leaves per query.
        """
        trees, dim = self.trees, self.pages.width

        def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_id, vectors in zip(
                    batch["query_id"].tolist(), batch["nearest"]
                ):
                    query = sample_queries.vectors[sample_queries.ids == query_id][0]
                    yield pa.record_batch(
                        {
                            "steps": trees.steps_to(
                                query, to_matrix(vectors.values, dim), limit
                            )
                        }
                    )

        repartitioned = neighbors.repartition(
            len(sample_queries.ids) // _TRIALS_PER_TASK + 1, "query_id"
        )
        probe_counts = (
            repartitioned.mapInArrow(count_probes, "steps bigint")
            .toArrow()["steps"]
            .to_numpy()
        )
        return (
            int(np.quantile(probe_counts, recall, method="inverted_cdf"))
            if len(probe_counts)
            else 1
        )
