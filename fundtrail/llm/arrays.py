"""NumPy helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the standard SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def ranks_in_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal keys in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(key, indices)`` pair for each distinct key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
