"""Resize a task's Arrow record batches to a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``batch_size`` rows, preserving row order. Only the last batch may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, batch_size - num_rows))
            batch = batch.slice(len(buffer[-1]))
            num_rows = num_rows + len(buffer[-1])
            if num_rows == batch_size:
                yield pa.concat_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
