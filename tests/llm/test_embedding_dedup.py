"""Test the grid order join against a brute-force all-pairs comparison."""

from math import inf

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fundtrail.llm.grid_order import GridOrderJoin, JoinSequence
from tests.llm.corpus import sort_rows

LABELLED_VECTOR_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<float>",
    "label": "int",
}


def brute_force_dedup(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
        component_ids,
    ):
        component_ids = propagated_ids
    return sort_rows(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def make_mixed_vectors():
    """Generate loose clusters near the similarity threshold, a long chain, many near-duplicates and exact duplicates."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(12, 6)).repeat(30, axis=0) + rng.normal(
        0, 0.2, (360, 6)
    )
    angles = np.arange(28) * 0.19
    chain = np.c_[np.cos(angles), np.sin(angles), np.zeros((28, 4))] * rng.uniform(
        0.1, 9, (28, 1)
    )
    vectors = np.vstack(
        [
            clusters,
            chain,
            rng.normal(1, 0.003, (300, 6)),
            clusters[:2].repeat(40, axis=0),
        ]
    )
    labels = np.r_[rng.integers(0, 3, 360), [0] * 28, [1] * 300, rng.integers(0, 3, 80)]
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )


def test_join_prunes_most_intervals_of_sorted_sequence(monkeypatch):
    angles = np.linspace(0, 6, 8192)
    compare_calls = []
    ones = np.ones(len(angles), np.int64)
    sequence = JoinSequence(
        GridOrderJoin(), np.eye(2), np.c_[np.cos(angles), np.sin(angles)], ones, ones
    )
    original_compare = sequence.compare
    monkeypatch.setattr(
        sequence,
        "compare",
        lambda *intervals: compare_calls.append(intervals)
        or original_compare(*intervals),
    )
    sequence.join(range(len(angles)), range(len(angles)))
    assert len(compare_calls) < 100 and not sequence.roots.any()
    assert sequence.reach[4000] == 2 * int(np.arccos(0.98) / angles[1]) + 1
