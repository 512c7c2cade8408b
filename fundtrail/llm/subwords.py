"""Bags of hashed character n-grams, built from lowercased words with surrounding punctuation stripped."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundtrail.llm.arrays import positions_in_runs, splitmix64
from fundtrail.llm.words import Words, flatten_bytes

_NGRAM_SIZES = range(3, 7)
_BOUNDARY = ord(" ")
# The 64-bit prime of the FNV hash.
_FNV_PRIME = 0x100000001B3


class SubwordBags(NamedTuple):
    """Text features factored into two sparse matrices: word frequencies per text and n-gram buckets per word."""

    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    gram_word: np.ndarray
    gram_bucket: np.ndarray
    texts: int
    words: int

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> SubwordBags:
        words = Words.of(texts)
        trimmed = pc.ascii_trim(
            words.vocabulary, string.punctuation
        ).dictionary_encode()
        num_words = max(len(trimmed.dictionary), 1)
        pairs, counts = np.unique(
            words.text * num_words + trimmed.indices.to_numpy()[words.code],
            return_counts=True,
        )
        text_ids, word_ids = np.divmod(pairs, num_words)
        gram_word, gram_hash = _hash_char_ngrams(trimmed.dictionary)
        totals = np.bincount(
            text_ids,
            counts * np.bincount(gram_word, minlength=num_words)[word_ids],
            len(texts),
        )
        buckets = (gram_hash >> 64 - bucket_bits).astype(np.int64)
        return cls(
            text_ids,
            word_ids,
            counts / totals.clip(min=1)[text_ids],
            gram_word,
            buckets,
            len(texts),
            num_words,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over each text's n-grams."""
        word_values = np.bincount(
            self.gram_word, bucket_values[self.gram_bucket], self.words
        )
        return np.bincount(self.text, self.share * word_values[self.word], self.texts)

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of ``average``, mapping per-text values to per-bucket values."""
        word_values = np.bincount(
            self.word, self.share * text_values[self.text], self.words
        )
        return np.bincount(self.gram_bucket, word_values[self.gram_word], num_buckets)

    def buckets_by_text(self) -> Iterator[np.ndarray]:
        buckets_by_word = self.gram_bucket[np.argsort(self.gram_word, kind="stable")]
        counts = np.bincount(self.gram_word, minlength=self.words)
        offsets = np.cumsum(counts) - counts
        for word_ids in np.split(
            self.word, np.searchsorted(self.text, np.arange(1, self.texts))
        ):
            yield buckets_by_word[
                np.repeat(offsets[word_ids], counts[word_ids])
                + positions_in_runs(counts[word_ids])
            ]

    def compacted(self) -> tuple[np.ndarray, SubwordBags]:
        """Return the distinct buckets and a copy of the bags that indexes into them, downcast to save memory."""
        buckets, inverse = np.unique(
            self.gram_bucket.astype(np.int32), return_inverse=True
        )
        fields = {
            name: getattr(self, name).astype(np.min_scalar_type(self.words))
            for name in ("word", "gram_word")
        }
        return buckets, self._replace(
            text=self.text.astype(np.int32),
            gram_bucket=inverse.astype(np.int32),
            **fields,
        )


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram. Spaces mark the start and end of each word."""
    data, lengths = flatten_bytes(words)
    joined = (
        np.insert(data, np.r_[0, np.cumsum(lengths)], _BOUNDARY)
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word = np.cumsum(code_points == _BOUNDARY) - 1
    word_ids = []
    hashes = []
    rolling_hash = code_points
    for size in range(2, _NGRAM_SIZES.stop):
        rolling_hash = rolling_hash[:-1] * _FNV_PRIME ^ code_points[size - 1 :]
        if size in _NGRAM_SIZES:
            start_word_ids = char_to_word[: len(rolling_hash)]
            within_word = (
                start_word_ids == char_to_word[size - 2 : size - 2 + len(rolling_hash)]
            )
            word_ids.append(start_word_ids[within_word])
            hashes.append(rolling_hash[within_word])
    return np.concatenate(word_ids), splitmix64(np.concatenate(hashes))
