"""Block-compressed posting lists for one shard, with the last document id and maximum impact stored per block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fundtrail.llm.arrays import positions_in_runs

BLOCK_SIZE = 64
# Arrays stored per shard: document frequency per term, three block metadata arrays and the concatenated block data.
STORED_DTYPES = {
    "df": "<i4",
    "block_last": "<i4",
    "block_max": "<i4",
    "block_bytes": "<u2",
    "data": "u1",
}

# Maps document ids and term frequencies to the term's unweighted contribution to each document's score.
Impact = Callable[[np.ndarray, np.ndarray], np.ndarray]


def encode_varbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-byte encode ``values`` and return the bytes and the encoded length of each value.

    Each byte holds seven bits, least significant group first. The high bit marks a value's last byte.
    """
    lengths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    ends = np.cumsum(lengths, dtype=np.int64)
    data = np.empty(lengths.sum(dtype=np.int64), np.uint8)
    data[ends - lengths] = values & 127
    for offset in range(1, lengths.max(initial=0)):
        remaining = np.flatnonzero(lengths > offset)
        data[ends[remaining] - lengths[remaining] + offset] = (
            values[remaining] >> 7 * offset & 127
        )
    data[ends - 1] |= 128
    return data, lengths


def decode_varbyte(data: np.ndarray) -> np.ndarray:
    last_byte_idx = np.flatnonzero(data >= 128)
    lengths = np.diff(last_byte_idx, prepend=-1)
    values = data[last_byte_idx].astype(np.int64) & 127
    for offset in range(1, lengths.max(initial=0)):
        remaining = np.flatnonzero(lengths > offset)
        values[remaining] = (
            values[remaining] << 7 | data[last_byte_idx[remaining] - offset]
        )
    return values


def compress_postings(
    term: np.ndarray, doc: np.ndarray, tf: np.ndarray, impact: Impact
) -> dict[str, bytes]:
    """Compress postings into the ``STORED_DTYPES`` arrays.

    Postings must be sorted by term and document, and both must have contiguous ids.
    """
    doc_freq = np.bincount(term)
    block_counts = -(-doc_freq // BLOCK_SIZE)
    starts = np.repeat(
        np.cumsum(doc_freq) - doc_freq, block_counts
    ) + BLOCK_SIZE * positions_in_runs(block_counts)
    deltas = np.diff(doc, prepend=doc[:1])
    deltas[starts] = doc[starts]
    data, lengths = encode_varbyte(np.stack([deltas, tf], axis=1).ravel())
    arrays = {
        "df": doc_freq,
        "block_last": np.maximum.reduceat(doc, starts),
        "block_max": np.maximum.reduceat(impact(doc, tf), starts),
        "block_bytes": np.add.reduceat(lengths, 2 * starts, dtype=np.int32),
        "data": data,
    }
    return {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in STORED_DTYPES.items()
    }


class Postings:
    """Posting lists for the given ``terms`` of a stored shard. Terms are renumbered from 0 in the order given."""

    def __init__(
        self,
        shard: dict[str, np.ndarray],
        terms: np.ndarray,
        num_docs: int,
        impact: Impact,
    ):
        self.documents = num_docs
        self.impact = impact
        self._data = shard["data"]
        all_block_counts = -(-shard["df"].astype(np.int64) // BLOCK_SIZE)
        counts = all_block_counts[terms]
        blocks = np.repeat(
            np.cumsum(all_block_counts)[terms] - counts, counts
        ) + positions_in_runs(counts)
        self._list_ends = np.cumsum(counts)
        self._keys = (
            np.repeat(np.arange(len(terms)), counts) * num_docs
            + shard["block_last"][blocks]
        )
        self._sizes = shard["block_bytes"][blocks].astype(np.int64)
        self._starts = (
            np.cumsum(shard["block_bytes"], dtype=np.int64)[blocks] - self._sizes
        )
        self._maxima = shard["block_max"][blocks].astype(np.int64)
        self.list_maxima = np.maximum.reduceat(self._maxima, self._list_ends - counts)

    def block_maxima(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return an upper bound on the impact of each (term, document) pair without decompressing any blocks."""
        blocks = self._block_for(terms, docs)
        return np.where(
            blocks < self._list_ends[terms], self._maxima.take(blocks, mode="clip"), 0
        )

    def impacts(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the impact of each (term, document) pair, decompressing only the block that could contain it."""
        blocks = self._block_for(terms, docs)
        result = np.zeros(len(docs), np.int64)
        in_range = np.flatnonzero(blocks < self._list_ends[terms])
        unique_blocks, inverse = np.unique(blocks[in_range], return_inverse=True)
        block_idx, doc, tf = self.decompress(unique_blocks)
        posting_keys = block_idx * self.documents + doc
        lookup_keys = inverse * self.documents + docs[in_range]
        positions = np.searchsorted(posting_keys, lookup_keys)
        is_match = posting_keys[positions] == lookup_keys
        result[in_range[is_match]] = self.impact(
            doc[positions[is_match]], tf[positions[is_match]]
        )
        return result

    def between(
        self, terms: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``terms``, document id and impact of each posting in documents ``[start, stop)``."""
        first_blocks = self._block_for(terms, start)
        counts = (
            np.minimum(self._block_for(terms, stop - 1) + 1, self._list_ends[terms])
            - first_blocks
        )
        block_idx, doc, tf = self.decompress(
            np.repeat(first_blocks, counts) + positions_in_runs(counts)
        )
        in_range = (doc >= start) & (doc < stop)
        doc = doc[in_range]
        return (
            np.repeat(np.arange(len(terms)), counts)[block_idx[in_range]],
            doc,
            self.impact(doc, tf[in_range]),
        )

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the given blocks and return each posting's index into ``blocks``, document id and term frequency."""
        sizes = self._sizes[blocks]
        offsets = np.cumsum(sizes) - sizes
        data = self._data[
            np.repeat(self._starts[blocks] - offsets, sizes) + np.arange(sizes.sum())
        ]
        counts = np.add.reduceat(data >= 128, offsets, dtype=np.int64) // 2
        deltas, tf = decode_varbyte(data).reshape(-1, 2).T
        block_idx = np.repeat(np.arange(len(blocks)), counts)
        prefix_sums = np.cumsum(deltas)
        return (
            block_idx,
            prefix_sums - (prefix_sums - deltas)[np.cumsum(counts) - counts][block_idx],
            tf,
        )

    def _block_for(self, terms: np.ndarray, docs: np.ndarray | int) -> np.ndarray:
        """Return each term's first block ending at or after the document, or one past its last block if none does."""
        return np.searchsorted(self._keys, terms * self.documents + docs)
