"""Tests for gradient computation, gradient accumulation and training convergence."""

import json
import tracemalloc
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from fundtrail.models import layers
from fundtrail.operators import graph
from tests.brute_force import valid_events
from tests.datasets import TINY_GRAPH, TINY_TRANSFERS
from tests.support import (
    collect_tuples,
)

BATCHES = list(batched(valid_events(TINY_TRANSFERS), TINY_GRAPH.train_batch))
NODES = sorted(
    {
        acct
        for batch in BATCHES
        for event in batch
        for acct in (event.payer, event.payee)
    }
)


def measure_peak_memory(func):
    """Warm up `func`, then return the result and peak Python and NumPy memory (in bytes) of a second call."""
    func()
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scatter_add_rows_accumulates_in_order_without_per_element_index():
    rng = np.random.default_rng(7)
    row_indices = np.where(rng.random(4000) < 0.1, 0, rng.integers(1000, size=4000))
    values, (actual, expected) = rng.normal(size=(4000, 128)).astype(
        np.float32
    ), np.zeros((2, 1000, 128), np.float32)
    for row_index, value in zip(row_indices, values):
        expected[row_index] += value
    np.unique(row_indices)
    tracemalloc.start()
    layers.scatter_add_rows(actual, row_indices, values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual.tobytes() == expected.tobytes() and peak_bytes < values.nbytes
