"""Exact maximum inner product search using an M-tree (Ciaccia, Patella and Zezula, 1997).

Each entry in a node stores an object, its distance to the parent routing object and, in internal
nodes, the covering radius of its subtree. By the triangle inequality, these distances give a lower
bound on the distance from a query to a whole subtree, often without reading the entry's object. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, that bound and the subtree's maximum norm give an upper bound on the score.

The root node is small and is shipped to the tasks that route queries. Its subtrees are built, stored
and searched on executors. A query first searches its nearest root entry, and then only the entries
whose upper bound is at least the ``k``-th best score found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.llm import vector_search
from fundtrail.llm.arrays import groups, ranks_in_groups
from fundtrail.llm.sampling import hash_sample
from fundtrail.llm.vector_search import (
    Pages,
    Queries,
    TopKBuffer,
    inner_products,
    to_matrix,
    squared_norms,
)
from fundtrail.settings import SEED
from fundtrail.sources.scratch import materialize

# Bounds are relaxed by this fraction of the squared norms so that rounding errors never prune a true hit.
_TOLERANCE = 1e-6


class Node(NamedTuple):
    """An M-tree node. ``targets`` holds child node indices, or vector ids in a leaf."""

    is_leaf: bool
    objects: np.ndarray
    targets: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray
    top_square: np.ndarray

    def score_bounds(
        self, query_sq_norms: np.ndarray, min_distances: np.ndarray, scale: float
    ) -> np.ndarray:
        """Return an upper bound on the scores under each entry, given lower bounds on the distance to its object."""
        gap = np.maximum(min_distances - self.radius, 0)
        return (
            query_sq_norms[:, None] * (1 + _TOLERANCE)
            + self.top_square
            + scale * _TOLERANCE
            - gap * gap
        ) / 2


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        squared_norms(left)[:, None]
        + squared_norms(right)
        - 2 * inner_products(left, right)
    )
    return np.sqrt(sq_distances.clip(min=0))


def bulk_load(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[tuple]:
    """Build a subtree by recursively assigning vectors to the nearest sampled pivot. Return its nodes, root last."""
    rng = np.random.default_rng(SEED)
    sq_norms = squared_norms(vectors)
    nodes = []

    def build_node(members: np.ndarray, parent_dists: np.ndarray) -> int:
        if len(members) <= capacity:
            node = Node(
                True,
                vectors[members],
                ids[members],
                parent_dists,
                np.zeros(len(members)),
                sq_norms[members],
            )
        else:
            pivots = rng.choice(
                len(members),
                min(capacity - 1, 2 * len(members) // capacity),
                replace=False,
            )
            distances = pairwise_distances(vectors[members], vectors[members[pivots]])
            entries = []
            for nearest, cluster in groups(distances.argmin(axis=1)):
                # Split a cluster holding over half the vectors so the tree stays shallow, even with duplicates.
                for part in np.array_split(
                    cluster, 1 + (2 * len(cluster) > len(members))
                ):
                    subset = members[part]
                    dists = distances[part, nearest]
                    entries.append(
                        (
                            pivots[nearest],
                            build_node(subset, dists),
                            dists.max(),
                            sq_norms[subset].max(),
                        )
                    )
            selected, children, radius, max_sq_norms = map(np.array, zip(*entries))
            node = Node(
                False,
                vectors[members[selected]],
                children,
                parent_dists[selected],
                radius,
                max_sq_norms,
            )
        nodes.append(tuple(node))
        return len(nodes) - 1

    build_node(np.arange(len(ids)), np.zeros(len(ids)))
    return nodes


def best_first(nodes: list[tuple], queries: Queries, found: TopKBuffer) -> int:
    """Run a best-first search of a subtree for a query block and return the number of inner products computed.

    Each query has its own priority queue of nodes, ordered by score bound. The number of nodes popped
    doubles on every iteration, and queries that visit the same node are processed together.
    """
    top_k = TopKBuffer(found.k)
    sq_norms = squared_norms(queries.vectors)
    num_products = 0
    scale = Node(*nodes[-1]).top_square.max()
    count = len(queries.ids)
    queue = [
        (
            np.arange(count),
            np.full(count, len(nodes) - 1),
            np.full(count, np.inf),
            np.zeros(count),
        )
    ]
    pop_limit = 1
    while queue:
        query_rows, node_ids, bound, pivot_dists = map(np.concatenate, zip(*queue))
        active = np.flatnonzero(bound >= queries.floors[query_rows])
        active = active[
            np.lexsort((pivot_dists[active], -bound[active], query_rows[active]))
        ]
        should_pop = ranks_in_groups(query_rows[active]) < pop_limit
        popped = active[should_pop]
        pending = active[~should_pop]
        queue = (
            [
                (
                    query_rows[pending],
                    node_ids[pending],
                    bound[pending],
                    pivot_dists[pending],
                )
            ]
            if len(pending)
            else []
        )
        for node_id, visits in groups(node_ids[popped]):
            node, rows = Node(*nodes[node_id]), query_rows[popped[visits]]
            min_distances = np.abs(pivot_dists[popped[visits], None] - node.to_parent)
            is_candidate = (
                node.score_bounds(sq_norms[rows], min_distances, scale)
                >= queries.floors[rows, None]
            )
            if not is_candidate.any():
                continue
            rows, entry_mask = rows[is_candidate.any(axis=1)], is_candidate.any(axis=0)
            node = Node(node.is_leaf, *(column[entry_mask] for column in node[1:]))
            num_products += len(rows) * len(node.objects)
            if node.is_leaf:
                top_k.offer(queries.take(rows), node.targets, node.objects)
            else:
                distances = pairwise_distances(queries.vectors[rows], node.objects)
                child_bounds = node.score_bounds(sq_norms[rows], distances, scale)
                row, entry = np.nonzero(child_bounds >= queries.floors[rows, None])
                queue.append(
                    (
                        rows[row],
                        node.targets[entry],
                        child_bounds[row, entry],
                        distances[row, entry],
                    )
                )
        top_k.settle()
        queries = top_k.raise_floors(queries)
        pop_limit = min(2 * pop_limit, len(nodes))
    found.add(*top_k.hits)
    return num_products


def _select_root_entries(
    root: Node, queries: Queries, first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's nearest root entry if ``first``, otherwise the remaining entries that cannot be pruned."""
    if not len(root.targets):
        return np.empty(0, np.int64), root.targets
    distances = pairwise_distances(queries.vectors, root.objects)
    nearest = distances.argmin(axis=1)
    if first:
        return np.arange(len(nearest)), root.targets[nearest]
    sq_norms = squared_norms(queries.vectors)
    scale = root.top_square.max()
    is_candidate = (
        root.score_bounds(sq_norms, distances, scale) >= queries.floors[:, None]
    )
    # In a near tie, rounding may have selected either entry in the first pass, so skip neither.
    is_nearest = distances**2 <= distances.min(
        axis=1, keepdims=True
    ) ** 2 + _TOLERANCE * (sq_norms[:, None] + scale)
    rows, entries = np.nonzero(
        is_candidate & ~(is_nearest & (is_nearest.sum(axis=1, keepdims=True) == 1))
    )
    return rows, root.targets[entries]


@dataclass(frozen=True)
class MTree:
    """An M-tree index over a DataFrame of vectors. See ``vector_search`` for which rows are valid."""

    root: Node
    subtrees: Pages
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        capacity: int = 128,
        subtree_size: int = 8192,
        root_size: int = 4096,
    ) -> MTree:
        """Index all valid rows. ``root_size`` caps the pivot sample; oversized cells get multiple subtrees."""
        if capacity < 3:
            raise ValueError("a node needs room for at least 3 entries")
        vectors = vector_search.filter_valid_vectors(vectors)
        num_rows, dim = vectors.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 1)"
        ).first()
        sample = hash_sample(
            vectors,
            ["vec_id"],
            min(2 * num_rows // subtree_size + 1, root_size),
            num_rows,
        )
        pivots = to_matrix(sample.toArrow()["embedding"], dim)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), vector_search.QUERY_BLOCK_SIZE):
                    rows = batch.slice(start, vector_search.QUERY_BLOCK_SIZE)
                    points = to_matrix(rows["embedding"], dim)
                    distances = pairwise_distances(points, pivots)
                    columns = {
                        "cell": distances.argmin(1),
                        "reach": distances.min(1),
                        "square": squared_norms(points),
                    }
                    yield pa.record_batch(
                        {
                            "vec_id": rows["vec_id"],
                            "embedding": rows["embedding"],
                            **columns,
                        }
                    )

        schema = f"{vectors.schema.toDDL()}, cell bigint, reach double, square double"
        members = materialize(vectors.mapInArrow(assign_cells, schema))
        cell_stats = (
            members.groupBy("cell")
            .agg(F.max("reach"), F.max("square"))
            .toArrow()
            .sort_by("cell")
        )
        cells, radius, max_sq_norms = (
            column.to_numpy() for column in cell_stats.columns
        )
        root = Node(
            False, pivots[cells], cells, np.zeros(len(cells)), radius, max_sq_norms
        )
        build_subtree = partial(bulk_load, capacity=capacity)
        return cls(
            root,
            Pages.write(
                members.drop("reach", "square"), dim, subtree_size, build_subtree
            ),
            vectors,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A query's own id is excluded, and ties are broken by the smaller id. The result is empty if either input is.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = vector_search.filter_valid_vectors(queries)
        score_type = vector_search.infer_score_type(queries, self.vectors)
        probe = partial(self.subtrees.search, scan=best_first, k=k, kind=score_type)
        initial_hits = materialize(
            vector_search.merge_hits(
                probe(queries, partial(_select_root_entries, self.root, first=True)), k
            )
        )
        thresholds = initial_hits.selectExpr(
            "query_id AS vec_id", f"-double(get(hits, {k - 1}).loss) AS floor"
        )
        queries_with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
            -np.inf, "floor"
        )
        remaining_hits = probe(
            queries_with_thresholds,
            partial(_select_root_entries, self.root, first=False),
        )
        return vector_search.explode_ranked_hits(
            vector_search.merge_hits(initial_hits.union(remaining_hits), k)
        )
