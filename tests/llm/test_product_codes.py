"""Tests for FlatBlocks product quantization against a reference implementation of Lloyd's algorithm."""

import hashlib
from math import inf

import numpy as np
import pyarrow.parquet as pq
import pytest
from fundtrail.llm.flat_blocks import FlatBlocks, hilbert_order
from tests.llm.corpus import VECTOR_SCHEMA

LABELLED_VECTOR_SCHEMA = {**VECTOR_SCHEMA, "label": "int"}


def reference_lloyd(
    vectors, num_subspaces=8, num_centroids=16, num_iterations=6, scale=4096
):
    """Return the codebooks, codes and squared quantization errors. Vectors must be sorted by ID."""
    subvectors = (
        np.floor(scale * np.array(vectors, np.float32).astype(float))
        .astype(int)
        .reshape(len(vectors), num_subspaces, -1)
    )
    codebooks = subvectors[:num_centroids].swapaxes(0, 1).copy()
    for iteration in range(num_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, cluster in np.ndindex(codebooks.shape[:2]):
            if iteration < num_iterations and len(
                points := subvectors[codes[:, subspace] == cluster, subspace]
            ):
                codebooks[subspace, cluster] = points.sum(axis=0) // len(points)
    return (
        codebooks,
        [bytes(code.tolist()) for code in codes],
        distances.min(axis=2).sum(axis=1).tolist(),
    )


def test_hilbert_ordered_blocks_have_few_candidate_centroids():
    rng = np.random.default_rng(1)
    points = rng.integers(-40_000, 40_000, (50_001, 2))
    centroids = rng.integers(-40_000, 40_000, (16, 2))
    blocks = FlatBlocks.of(points[hilbert_order(points)])
    candidate_counts = blocks.shortlists(centroids).sum(axis=1)
    assert candidate_counts.mean() < 2 and (candidate_counts == 1).mean() > 0.4
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    expected = [
        [*points[nearest == cluster].sum(axis=0), (nearest == cluster).sum()]
        for cluster in range(16)
    ]
    assert blocks.totals(centroids).tolist() == expected
