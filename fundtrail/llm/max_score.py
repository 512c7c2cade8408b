"""Block-Max MaxScore top-k retrieval over one shard (Turtle and Flood, 1995; Chakrabarti et al., 2011).

Each query's posting lists are sorted by their maximum score contribution. Lists that together cannot
exceed the current k-th best score are non-essential, and only essential lists generate candidates. A
candidate's upper bound is then tightened by replacing the non-essential list maxima with block maxima,
and blocks are decompressed only for candidates that are not pruned. Documents are processed in windows
and queries in batches, so every step is vectorized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from fundtrail.llm.arrays import groups, positions_in_runs, ranks_in_groups
from fundtrail.llm.postings import Postings

# Keep the first window small because there is no pruning threshold yet.
INITIAL_WINDOW_SIZE = 128
MAX_WINDOW_SIZE = 2048

_LISTS_PER_BATCH = 1024
_MAX_STRIDE = 256


class Hits(NamedTuple):
    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray

    def take(self, rows: np.ndarray) -> Hits:
        return Hits(*(column[rows] for column in self))


def find_top_k_documents(
    shard: Postings, query: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int
) -> Iterator[Hits]:
    """Yield each query's top ``k`` documents with a positive score, breaking ties in favor of earlier documents.

    ``query``, ``term`` and ``weight`` are parallel arrays with one entry per query term.
    """
    list_counts = np.bincount(query)
    for _, idx in groups(
        ((np.cumsum(list_counts) - list_counts) // _LISTS_PER_BATCH)[query]
    ):
        query_ids, local_ids = np.unique(query[idx], return_inverse=True)
        hits = _MaxScoreSearch(shard, local_ids, term[idx], weight[idx], k).run()
        yield hits._replace(query=query_ids[hits.query])


def _iter_windows(num_docs: int) -> Iterator[tuple[int, int]]:
    start, size = 0, INITIAL_WINDOW_SIZE
    while start < num_docs:
        yield start, min(start + size, num_docs)
        start = start + size
        size = min(4 * size, MAX_WINDOW_SIZE)


class _MaxScoreSearch:
    """Search state for a query batch: each query's posting lists by ascending upper bound, and its current top hits."""

    def __init__(
        self,
        shard: Postings,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        k: int,
    ):
        self.shard, self.k = shard, k
        bound = weight * shard.list_maxima[term]
        order = np.lexsort((bound, query))
        self.query = query[order]
        self.term = term[order]
        self.weight = weight[order]
        self.bound = bound[order]
        self.first_list = np.flatnonzero(np.diff(self.query, prepend=-1))
        prefix_sums = np.cumsum(self.bound)
        self.bound_so_far = (
            prefix_sums - (prefix_sums - self.bound)[self.first_list][self.query]
        )
        self.threshold = np.zeros(len(self.first_list), np.int64)
        self.heap = Hits(*np.empty((3, 0), np.int64))

    def run(self) -> Hits:
        for start, stop in _iter_windows(self.shard.documents):
            is_essential = self.bound_so_far > self.threshold[self.query]
            num_non_essential = np.bincount(
                self.query[~is_essential], minlength=len(self.threshold)
            )
            candidates = self._proposed(is_essential, start, stop)
            candidates = self._lowered(
                candidates, num_non_essential, self._list_above_block
            )
            self._keep(
                self._lowered(candidates, num_non_essential, self._block_above_posting)
            )
        return self.heap

    def _proposed(self, is_essential: np.ndarray, start: int, stop: int) -> Hits:
        """Return candidates whose upper bound exceeds the threshold.

        The bound uses exact impacts for essential lists and list maxima for the rest.
        """
        bounds = np.add.reduceat(self.bound * ~is_essential, self.first_list).repeat(
            stop - start
        )
        essential = np.flatnonzero(is_essential)
        idx, doc, impact = self.shard.between(self.term[essential], start, stop)
        np.add.at(
            bounds,
            self.query[essential][idx] * (stop - start) + doc - start,
            self.weight[essential][idx] * impact,
        )
        bounds = bounds.reshape(-1, stop - start)
        query, doc_offset = np.nonzero(bounds > self.threshold[:, None])
        return Hits(query, start + doc_offset, bounds[query, doc_offset])

    def _lowered(
        self,
        candidates: Hits,
        num_non_essential: np.ndarray,
        slack_fn: Callable[..., np.ndarray],
    ) -> Hits:
        """Tighten the bounds by subtracting ``slack_fn`` for each non-essential list, highest-bound list first.

        Candidates that no longer exceed the threshold are pruned.
        """
        processed = 0
        while (
            remaining := (num_non_essential[candidates.query] - processed).clip(min=0)
        ).any():
            stride = min(1 + processed // 8, _MAX_STRIDE)
            counts = remaining.clip(max=stride)
            row = np.repeat(np.arange(len(counts)), counts)
            list_idx = (self.first_list[candidates.query] + remaining - counts)[
                row
            ] + positions_in_runs(counts)
            np.subtract.at(
                candidates.score, row, slack_fn(list_idx, candidates.doc[row])
            )
            candidates = candidates.take(
                candidates.score > self.threshold[candidates.query]
            )
            processed = processed + stride
        return candidates

    def _list_above_block(self, list_idx: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return self.bound[list_idx] - self.weight[list_idx] * self.shard.block_maxima(
            self.term[list_idx], docs
        )

    def _block_above_posting(
        self, list_idx: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        terms = self.term[list_idx]
        return self.weight[list_idx] * (
            self.shard.block_maxima(terms, docs) - self.shard.impacts(terms, docs)
        )

    def _keep(self, new_hits: Hits) -> None:
        hits = Hits(*map(np.concatenate, zip(self.heap, new_hits)))
        hits = hits.take(np.lexsort((hits.doc, -hits.score, hits.query)))
        ranks = ranks_in_groups(hits.query)
        self.heap, kth_hits = hits.take(ranks < self.k), hits.take(ranks == self.k - 1)
        self.threshold[kth_hits.query] = kth_hits.score
