"""Flat blocks of Hilbert-ordered integer points, with bounding boxes to prune the nearest-centroid search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fundtrail.llm.curve import hilbert_index

BLOCK_SIZE = 64

_CURVE_BITS = 32
_BLOCKS_PER_BATCH = 128


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort the points along a Hilbert curve over the dimensions with the widest range."""
    low = points.min(axis=0)
    spread = np.ptp(points, axis=0)
    widest_dims = np.argsort(-spread, kind="stable")[:_CURVE_BITS]
    bits = min(_CURVE_BITS // len(widest_dims), 16)
    cells = ((points - low)[:, widest_dims] << bits) // (spread[widest_dims] + 1)
    return np.argsort(hilbert_index(cells, bits), kind="stable")


class FlatBlocks(NamedTuple):
    """``points`` has shape (blocks, dimensions, slots). The last block is padded by repeating its last point."""

    points: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, sorted_points: np.ndarray) -> FlatBlocks:
        starts = np.arange(0, len(sorted_points), BLOCK_SIZE)
        indices = (starts[:, None] + np.arange(BLOCK_SIZE)).clip(
            max=len(sorted_points) - 1
        )
        min_dtype = np.min_scalar_type(-np.abs(sorted_points).max() - 1)
        points = np.ascontiguousarray(
            sorted_points.astype(min_dtype)[indices].swapaxes(1, 2)
        )
        sizes = np.diff(starts, append=len(sorted_points))
        return cls(
            points,
            sizes,
            points.min(axis=2),
            points.max(axis=2),
            np.add.reduceat(sorted_points, starts),
        )

    def shortlists(self, centroids: np.ndarray) -> np.ndarray:
        """Return a (blocks, centroids) mask of centroids that may be nearest, or tied, for a point in the block.

        A centroid is pruned if its minimum distance to the bounding box exceeds another's maximum distance.
        """
        below = self.low[:, None] - centroids
        above = centroids - self.high[:, None]
        min_distances = (np.maximum(below, above).clip(min=0) ** 2).sum(axis=2)
        max_distances = (np.minimum(below, above) ** 2).sum(axis=2)
        return min_distances <= max_distances.min(axis=1, keepdims=True)

    def nearest(
        self, centroids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest candidate's index and squared distance per block and slot. Ties go to the lowest index."""
        assignments = np.zeros((len(self.points), self.points.shape[2]), np.int64)
        distances = np.full_like(assignments, np.iinfo(np.int64).max)
        for index, centroid in enumerate(centroids):
            candidate_blocks = np.flatnonzero(candidates[:, index])
            for start in range(0, len(candidate_blocks), _BLOCKS_PER_BATCH):
                blocks = candidate_blocks[start : start + _BLOCKS_PER_BATCH]
                offsets = self.points[blocks] - centroid[:, None]
                new_distances = np.einsum("bds,bds->bs", offsets, offsets)
                best_distances = distances[blocks]
                assignments[blocks] = np.where(
                    new_distances < best_distances, index, assignments[blocks]
                )
                distances[blocks] = np.minimum(new_distances, best_distances)
        return assignments, distances

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the coordinate sums of its assigned points, followed by their count.

        Blocks with a single candidate use their precomputed sums, so their points are not scanned.
        """
        candidates = self.shortlists(centroids)
        needs_scan = candidates.sum(axis=1) > 1
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            candidates[~needs_scan].argmax(axis=1),
            np.c_[self.sums, self.sizes][~needs_scan],
        )

        assignments, _ = self.nearest(centroids, candidates & needs_scan[:, None])
        point_mask = needs_scan[:, None] & (
            np.arange(assignments.shape[1]) < self.sizes[:, None]
        )
        assignments = assignments[point_mask]
        for dimension in range(centroids.shape[1]):
            np.add.at(
                totals[:, dimension],
                assignments,
                self.points[:, dimension][point_mask].astype(np.int64),
            )
        totals[:, -1] += np.bincount(assignments, minlength=len(centroids))
        return totals
