"""Approximate nearest neighbour search by cosine similarity, using a two-level inverted file (IVF) index.

Each candidate is assigned to the cell of its nearest coarse centroid, and each query probes only
its nearest cells. The number of probes needed for good recall depends on the data, so it is
calibrated against an exact search on a sample of queries. Each task clusters its candidates into
finer cells and prunes those whose centroid and angular radius rule out a better match.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import cbrt, ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from fundtrail.functions import literals
from fundtrail.operators.blocks import to_list_array, to_matrix
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.settings import SEED
from fundtrail.sources.schemas import to_ddl, empty_table
from fundtrail.sources.scratch import checkpoint

QUERY_SAMPLE_SIZE = 1000

# Large cells are split into tiles of roughly TILE_SIZE queries by TILE_SIZE candidates.
TILE_SIZE = 32768

_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_CHUNK_SIZE = 512

_MATCH_SCHEMA = {"acct": "string", "nearest": "string", "similarity": "double"}


def find_nearest_accounts(
    queries: DataFrame,
    candidates: DataFrame,
    dim: int,
    tolerance: float = 0.05,
    recall: float = 0.99,
) -> DataFrame:
    """Find each query's approximate nearest candidate by ``embedding``, excluding self-matches.

    For a fraction ``recall`` of the sampled queries, the similarity is within ``tolerance`` of the
    exact best match. Zero vectors are excluded because their cosine similarity is undefined.
    """
    is_nonzero = "array_max(embedding) > 0 OR array_min(embedding) < 0"
    queries = checkpoint(queries.filter(is_nonzero))
    # Two accounts per duplicate embedding are enough: at least one is not the query account.
    candidates = checkpoint(
        top_n_per_group(candidates.filter(is_nonzero), ["embedding"], "acct", 2)
    )
    query_sample = _sample_vectors(queries, QUERY_SAMPLE_SIZE)
    # Only the coarse centroids are serialized with every task: 10 MB for 10**12 candidates of dimension 128.
    n_cells = ceil(cbrt(candidates.count()))
    if not n_cells or not len(query_sample):
        return empty_table(queries.sparkSession, _MATCH_SCHEMA)

    centroids = fit_centroids(
        _to_unit_vectors(
            _sample_vectors(candidates, n_cells * _SAMPLES_PER_CENTROID), dim
        ),
        n_cells,
    )
    assigned_candidates = checkpoint(
        _assign_to_nearest_cells(candidates, centroids, np.arange(n_cells), 1)
    )
    column_counts = _count_tiles_per_cell(assigned_candidates, n_cells)
    cell_ids = np.flatnonzero(column_counts)
    n_probes = _estimate_num_probes(
        query_sample,
        assigned_candidates,
        centroids[cell_ids],
        cell_ids,
        tolerance,
        recall,
    )
    assigned_queries = checkpoint(
        _assign_to_nearest_cells(queries, centroids[cell_ids], cell_ids, n_probes)
    )
    row_counts = _count_tiles_per_cell(assigned_queries, n_cells)

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        if not len(query_tile) or not len(candidate_tile):
            return pa.table(
                [query_tile["acct"][:0], candidate_tile["acct"][:0], np.zeros(0)],
                names=list(_MATCH_SCHEMA),
            )
        candidate_tile = candidate_tile.sort_by("acct")
        self_indices = (
            pc.index_in(query_tile["acct"], value_set=candidate_tile["acct"])
            .fill_null(-1)
            .to_numpy()
        )
        nearest, similarity, _ = find_best_matches(
            _to_unit_vectors(query_tile, dim),
            _to_unit_vectors(candidate_tile, dim),
            self_indices,
        )
        return pa.table(
            [query_tile["acct"], candidate_tile["acct"].take(nearest), similarity],
            names=list(_MATCH_SCHEMA),
        )

    query_tiles = _group_by_tile(
        assigned_queries, "tile_row", row_counts, "tile_column", column_counts
    )
    candidate_tiles = _group_by_tile(
        assigned_candidates, "tile_column", column_counts, "tile_row", row_counts
    )
    matches = (
        query_tiles.cogroup(candidate_tiles)
        .applyInArrow(search_tile, to_ddl(_MATCH_SCHEMA))
        .filter("acct != nearest")
    )
    return top_n_per_group(matches, ["acct"], "similarity DESC, nearest", 1)


def fit_centroids(unit_vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit spherical k-means on a sample, using farthest-first initialization."""
    sample = np.random.default_rng(SEED).permutation(unit_vectors)[
        : n_centroids * _SAMPLES_PER_CENTROID
    ]
    centroids = np.empty((n_centroids, sample.shape[1]))
    max_similarity = np.full(len(sample), -1.0)
    for centroid in centroids:
        centroid[:] = sample[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, sample @ centroid)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-9
        np.add.at(sums, _find_nearest_centroids(sample, centroids), sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def find_best_matches(
    queries: np.ndarray, candidates: np.ndarray, self_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find each query's most similar candidate, excluding the query's own entry in ``self_indices``.

    Expects unit vectors. Returns the candidate indices, their cosine similarities and the number
    of pairs compared.
    """
    centroids = fit_centroids(candidates, isqrt(len(candidates)))
    candidate_cells = _find_nearest_centroids(candidates, centroids)
    members = [
        np.flatnonzero(candidate_cells == cell) for cell in range(len(centroids))
    ]
    radii = [
        np.arccos((candidates[rows] @ centroid).min(initial=1).clip(-1))
        for rows, centroid in zip(members, centroids)
    ]
    angles = np.arccos((queries @ centroids.T).clip(-1, 1))
    upper_bounds = np.cos((angles - radii).clip(min=0))
    primary_cells = angles.argmin(axis=1)
    nearest = np.zeros(len(queries), np.int64)
    best_similarity = np.full(len(queries), -np.inf)
    n_compared = 0
    for is_primary in (True, False):
        for cell, columns in enumerate(members):
            query_indices = np.flatnonzero(
                ((primary_cells == cell) == is_primary)
                & (upper_bounds[:, cell] > best_similarity)
                & (len(columns) > 0)
            )
            for start in range(0, len(query_indices), _CHUNK_SIZE):
                rows = query_indices[start : start + _CHUNK_SIZE]
                cosines = (queries[rows] @ candidates[columns].T).clip(-1, 1)
                cosines[self_indices[rows, None] == columns] = -np.inf
                improved = cosines.max(axis=1) > best_similarity[rows]
                nearest[rows[improved]] = columns[cosines[improved].argmax(axis=1)]
                best_similarity[rows[improved]] = cosines[improved].max(axis=1)
                n_compared += cosines.size
    return nearest, best_similarity, n_compared


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.split(unit_vectors, range(_CHUNK_SIZE, len(unit_vectors), _CHUNK_SIZE))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(expr(f"xxhash64({SEED}, acct)")).limit(size).toArrow()


def _to_unit_vectors(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    matrix = to_matrix(table["embedding"], dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dim: int
) -> np.ndarray:
    """Return the query-by-candidate cosine similarity matrix, with self-matches set to negative infinity."""
    similarity = np.clip(
        _to_unit_vectors(queries, dim) @ _to_unit_vectors(candidates, dim).T, -1, 1
    )
    self_indices = (
        pc.index_in(queries["acct"], value_set=candidates["acct"])
        .fill_null(-1)
        .to_numpy()
    )
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    return similarity


def _assign_to_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, cell_ids: np.ndarray, k: int
) -> DataFrame:
    """Assign each vector to the ``k`` cells with the nearest centroids, returning one row per assignment."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_SIZE):
                chunk = batch.slice(start, _CHUNK_SIZE)
                nearest = np.argpartition(
                    _to_unit_vectors(chunk, centroids.shape[1]) @ centroids.T,
                    -k,
                    axis=1,
                )[:, -k:]
                yield chunk.append_column("cells", to_list_array(cell_ids[nearest]))

    assignments = vectors.mapInArrow(
        assign_cells, to_ddl(dict(vectors.dtypes) | {"cells": "array<bigint>"})
    )
    return assignments.selectExpr("acct", "embedding", "explode(cells) AS cell")


def _count_tiles_per_cell(assignments: DataFrame, n_cells: int) -> list[int]:
    cell_sizes = dict(assignments.groupBy("cell").count().collect())
    return [ceil(cell_sizes.get(cell, 0) / TILE_SIZE) for cell in range(n_cells)]


def _group_by_tile(
    assignments: DataFrame,
    hash_axis: str,
    bucket_counts: list[int],
    replica_axis: str,
    replica_counts: list[int],
) -> GroupedData:
    """Group rows by tile, hash-bucketing them along one axis and replicating them along the other."""
    return assignments.selectExpr(
        "*",
        f"pmod(xxhash64(acct), {literals.int_array(bucket_counts)}[int(cell)]) AS {hash_axis}",
        f"explode(sequence(0L, nullif({literals.int_array(replica_counts)}[int(cell)], 0) - 1)) AS {replica_axis}",
    ).groupBy("cell", "tile_row", "tile_column")


def _estimate_num_probes(
    query_sample: pa.Table,
    assigned_candidates: DataFrame,
    centroids: np.ndarray,
    cell_ids: np.ndarray,
    tolerance: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe so a fraction ``recall`` of the sample matches within ``tolerance`` of the best."""
    dim = centroids.shape[1]

    def find_batch_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_ranks = (
            np.argsort(
                np.argsort(-_to_unit_vectors(query_sample, dim) @ centroids.T, axis=1),
                axis=1,
            )
            + 1
        )
        for batch in batches:
            batch = batch.sort_by("cell")
            batch_cells, offsets = np.unique(
                batch["cell"].to_numpy(), return_index=True
            )
            best_per_cell = np.maximum.reduceat(
                _cosine_similarities(query_sample, batch, dim), offsets, axis=1
            )
            query_indices, cell_indices = np.nonzero(
                best_per_cell >= best_per_cell.max(axis=1, keepdims=True) - tolerance
            )
            ranks = cell_ranks[
                query_indices, np.searchsorted(cell_ids, batch_cells[cell_indices])
            ]
            yield pa.record_batch(
                {
                    "query": query_indices,
                    "cell_rank": ranks,
                    "similarity": best_per_cell[query_indices, cell_indices],
                }
            )

    batch_matches = assigned_candidates.mapInArrow(
        find_batch_matches, "query bigint, cell_rank bigint, similarity double"
    )
    within_tolerance = (
        aggregate(batch_matches, ["query", "cell_rank"], similarity="max(similarity)")
        .selectExpr("*", "max(similarity) OVER (PARTITION BY query) AS best")
        .filter(f"similarity >= best - {literals.double(tolerance)}")
    )
    required_probes = [
        row.needed
        for row in aggregate(
            within_tolerance, ["query"], needed="min(cell_rank)"
        ).collect()
    ]
    # Probe at least two cells so a query that is alone in its cell can still match another account.
    return min(
        max(int(np.quantile(required_probes, recall, method="higher")), 2),
        len(cell_ids),
    )
