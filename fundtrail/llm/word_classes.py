"""A hierarchy of word classes with one leaf per word, for a vocabulary of any size.

Token ids start at 0, and a class is a contiguous id range. Each class is split into ``BRANCHES`` ranges of
roughly equal frequency, or into single words if it has at most that many. Frequent words are therefore near
the root, and the depth grows with the vocabulary. The tree is implicit: splits derive from cumulative counts.
The branches of a class form a binary subtree whose nodes are also classes, so ``SPLIT_DEPTH`` binary
decisions select a branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fundtrail.llm.arrays import splitmix64

SPLIT_DEPTH = 4
BRANCHES = 1 << SPLIT_DEPTH

_BRANCH_BOUNDARIES = np.arange(BRANCHES + 1)


class Paths(NamedTuple):
    """Root-to-leaf paths, with one row of ``steps`` per word, padded with -1.

    Each step is an index into the other arrays: ``keys`` is the hash of the parent class, ``branch`` is the branch
    taken, and ``odds`` is the ratio of the sibling's mass to the chosen node's mass at each binary decision.
    """

    steps: np.ndarray
    keys: np.ndarray
    branch: np.ndarray
    odds: np.ndarray


class WordClasses(NamedTuple):
    """Prefix sums of ``words`` and ``mass`` over runs of words with similar frequency, from 0 up to the totals."""

    words: np.ndarray
    mass: np.ndarray

    @classmethod
    def of_runs(cls, word_counts: Sequence[int], mass: Sequence[float]) -> WordClasses:
        return cls(
            *(
                np.cumulative_sum(np.asarray(sizes, float), include_initial=True)
                for sizes in (word_counts, mass)
            )
        )

    def mass_before(self, token_ids: np.ndarray) -> np.ndarray:
        return np.interp(token_ids, self.words, self.mass)

    def cut(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the branch boundaries of each class ``[low, high)``.

        Only classes with fewer than ``BRANCHES`` words have empty branches.
        """
        start = self.mass_before(low)[:, None]
        end = self.mass_before(high)[:, None]
        quantiles = np.rint(
            np.interp(
                start + (end - start) * _BRANCH_BOUNDARIES / BRANCHES,
                self.mass,
                self.words,
            )
        ).astype(np.int64)
        low, high = low[:, None], high[:, None]
        extra_words = (quantiles - low - _BRANCH_BOUNDARIES).clip(
            0, (high - low - BRANCHES).clip(min=0)
        )
        return np.minimum(
            low + _BRANCH_BOUNDARIES + np.maximum.accumulate(extra_words, axis=1), high
        )

    def paths(self, token_ids: np.ndarray) -> Paths:
        """Return the paths for ``token_ids``, which must be ascending. Negative ids (unknown words) get empty paths."""
        low = np.zeros(1, np.int64)
        high = self.words[-1:].astype(np.int64)
        active_idx = np.flatnonzero(token_ids >= 0)
        steps, levels, step_offset = [], [], 0
        while len(low):
            bounds = self.cut(low, high)
            starts = bounds[:, :-1].ravel()
            ends = bounds[:, 1:].ravel()
            branch_idx = np.searchsorted(ends, token_ids[active_idx], side="right")
            is_new_branch = np.diff(branch_idx, prepend=-1) > 0
            steps.append(np.full(len(token_ids), -1, np.int32))
            steps[-1][active_idx] = step_offset + np.cumsum(is_new_branch) - 1
            visited = branch_idx[is_new_branch]
            is_internal = ends - starts > 1
            keys = splitmix64(splitmix64(low) + high.astype(np.uint64)).astype(
                np.uint32
            )
            odds = _odds_against(np.diff(self.mass_before(bounds)).ravel(), visited)
            levels.append(
                (
                    keys[visited >> SPLIT_DEPTH],
                    (visited & BRANCHES - 1).astype(np.uint8),
                    odds,
                )
            )
            frontier = visited[is_internal[visited]]
            low = starts[frontier]
            high = ends[frontier]
            active_idx = active_idx[is_internal[branch_idx]]
            step_offset += len(visited)
        return Paths(np.stack(steps, axis=1), *map(np.concatenate, zip(*levels)))


def _odds_against(mass: np.ndarray, branch_idx: np.ndarray) -> np.ndarray:
    """Compute ``Paths.odds`` for the given indices into ``mass``, which must list every branch of each class."""
    odds = np.empty((len(branch_idx), SPLIT_DEPTH), np.float32)
    for level in reversed(range(SPLIT_DEPTH)):
        odds[:, level] = mass[branch_idx ^ 1] / mass[branch_idx]
        mass = mass[::2] + mass[1::2]
        branch_idx = branch_idx >> 1
    return odds
