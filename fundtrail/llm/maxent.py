"""Scoring and training for a hashed maximum-entropy language model over the token IDs of a chunk of texts.

A word's probability is a hierarchical softmax: the product of softmaxes over classes, over subclasses, and
finally over the words in a class (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each softmax
is a binary split of a class, so it needs one weight per feature (Morin and Bengio, "Hierarchical
Probabilistic Neural Network Language Model", 2005). Each (context feature, class) pair hashes to a row holding
the weights of all splits down to that class's branches (Mikolov et al., "Strategies for Training Large Scale
Neural Network Language Models", 2011). Each row occupies one cache line.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fundtrail.llm.arrays import positions_in_runs, splitmix64
from fundtrail.llm.word_classes import BRANCHES, SPLIT_DEPTH, WordClasses

# Input kind and lookback distances for each feature: a word bigram, a class trigram and a skip-gram.
FEATURES = (("word", (1,)), ("class", (1, 2)), ("word", (2,)))

_CONTEXT_CLASSES = 256
_BATCH_SIZE = 2048
# These limits prevent overflow in float32 odds and int32 counters.
_MAX_LOGIT = 40.0
_MAX_VISITS = 1 << 30
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CACHE_LINE = 64

_SPLIT_LEVELS = np.arange(SPLIT_DEPTH)[:, None]
# Rows use a 1-indexed binary heap layout. Indexed by split level and branch, these tables give
# the weight's cell and its sign in the logit of the side not taken.
_CELLS = np.arange(BRANCHES, 2 * BRANCHES) >> SPLIT_DEPTH - _SPLIT_LEVELS
_SIGNS = (1 - 2 * (np.arange(BRANCHES) >> SPLIT_DEPTH - 1 - _SPLIT_LEVELS & 1)).astype(
    np.float32
)
# Deeper cells receive fewer of their row's updates, so they use a larger step size.
_STEP_FACTORS = ((_SPLIT_LEVELS + 1) / 2).astype(np.float32)


class Tokens(NamedTuple):
    """Concatenated tokens of texts with the given ``lengths``. ``code`` indexes the sorted token IDs in ``numbers``."""

    code: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, lengths: np.ndarray) -> Tokens:
        unique_ids, code = np.unique(token_ids, return_inverse=True)
        return cls(code, unique_ids, lengths)


class PathDecisions(NamedTuple):
    """The decisions on a batch's class-tree paths, with one path step per entry on the last axis.

    For each step, ``token`` is the token index and ``rows`` holds each feature's row offset. For each binary
    split, ``cells`` indexes each feature's weight and ``odds`` holds the model's odds against the correct side.
    """

    token: np.ndarray
    rows: np.ndarray
    cells: np.ndarray
    signs: np.ndarray
    odds: np.ndarray


class MaxEnt(NamedTuple):
    """A hashed maximum-entropy language model.

    With all-zero ``weights``, a word's probability is its share of the total mass. ``visits`` counts updates per row.
    """

    classes: WordClasses
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, classes: WordClasses, table_bits: int) -> MaxEnt:
        num_rows = len(FEATURES) << table_bits
        return cls(
            classes, np.zeros((num_rows, BRANCHES), np.float32), np.zeros(num_rows)
        ).copy()

    def copy(self) -> MaxEnt:
        """Return a copy with cache-line-aligned rows. Unpickling does not preserve this alignment."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE, np.uint8)
        weights = np.ndarray(
            self.weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE
        )
        weights[:] = self.weights
        return self._replace(weights=weights, visits=self.visits.copy())

    def feature_hashes(self, tokens: Tokens) -> np.ndarray:
        """Return context hashes with shape (features, tokens). Context never crosses a text boundary."""
        quantile = self.classes.mass_before(tokens.numbers) / max(
            self.classes.mass[-1], 1
        )
        values_by_kind = {
            "word": tokens.numbers + 2,
            "class": quantile * _CONTEXT_CLASSES + 1,
        }
        hashes_by_kind = {
            kind: splitmix64(values).astype(np.uint32)[tokens.code]
            for kind, values in values_by_kind.items()
        }
        position = positions_in_runs(tokens.lengths)
        hashes = np.zeros((len(FEATURES), len(tokens.code)), np.uint32)
        for row, (kind, distances) in zip(hashes, FEATURES):
            for distance in distances:
                row += np.roll(hashes_by_kind[kind], distance) * (position >= distance)
                row *= _HASH_MULTIPLIER
        return hashes

    def choices(self, tokens: Tokens) -> Iterator[tuple[slice, PathDecisions]]:
        """Yield each token batch with its path decisions, computed lazily from the current weights."""
        table_size = len(self.weights) // len(FEATURES)
        weights = self.weights.ravel()
        table_offsets = np.arange(len(FEATURES))[:, None] * table_size * BRANCHES
        paths = self.classes.paths(tokens.numbers)
        hashes = self.feature_hashes(tokens)
        token_idx = np.arange(_BATCH_SIZE).repeat(paths.steps.shape[1])
        for start in range(0, len(tokens.code), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            steps = paths.steps.take(tokens.code[batch], axis=0)
            valid_idx = np.flatnonzero(steps >= 0)
            token = token_idx.take(valid_idx)
            step = steps.take(valid_idx).astype(np.intp)
            row_hashes = (
                hashes[:, batch].take(token, axis=1) ^ paths.keys.take(step)
            ) * _HASH_MULTIPLIER
            rows = table_offsets + (
                row_hashes >> 33 - table_size.bit_length() << SPLIT_DEPTH
            ).astype(np.intp)
            branch = paths.branch.take(step).astype(np.intp)
            cells = rows[:, None] + _CELLS.take(branch, axis=1)
            signs = _SIGNS.take(branch, axis=1)
            odds = weights.take(cells).sum(axis=0)
            odds *= signs
            np.exp(odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=odds), out=odds)
            odds *= paths.odds.take(step, axis=0).T
            yield batch, PathDecisions(token, rows, cells, signs, odds)

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's conditional log10 probability over the vocabulary, or 0 if it is out of vocabulary."""
        log_probs = np.zeros(len(tokens.code))
        for batch, decisions in self.choices(tokens):
            neg_log_probs = np.log((decisions.odds + 1).astype(np.float64).prod(axis=0))
            log_probs[batch] -= np.bincount(
                decisions.token, neg_log_probs, len(log_probs[batch])
            )
        return log_probs / np.log(10)

    def learn(self, tokens: Tokens, rate: float, inertia: float) -> None:
        """Update the weights in place with one gradient step per batch.

        The step size at a row's second split level is ``rate / (inertia + visits)``.
        """
        weights = self.weights.ravel()
        # Temporarily store each row's visit count in its unused first cell to avoid a second cache miss.
        counts = weights.view(np.int32)
        initial_counts = self.visits.clip(max=_MAX_VISITS).astype(np.int32)
        counts[::BRANCHES] = initial_counts
        for _, (_, rows, cells, signs, odds) in self.choices(tokens):
            odds /= odds + 1
            odds *= signs
            odds *= -rate * _STEP_FACTORS
            # Update one feature at a time, most recently read first, so the rows stay in the CPU cache.
            for feature_rows, feature_cells in zip(rows[::-1], cells[::-1]):
                np.add.at(counts, feature_rows, np.int32(1))
                step_sizes = 1 / (
                    counts.take(feature_rows).astype(np.float32) + inertia
                )
                np.add.at(weights, feature_cells.ravel(), (odds * step_sizes).ravel())
        self.visits[:] += counts[::BRANCHES] - initial_counts
        counts[::BRANCHES] = 0
