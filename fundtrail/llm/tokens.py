"""Encode full texts as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundtrail.llm.words import as_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 40
_LETTERS = string.ascii_letters.encode()
_IS_LETTER = np.isin(np.arange(256), list(_LETTERS))
_PROBE_TEXT = (
    "The cat's  mat,\tcafé au lait.\n12.5% of it... <|endoftext|> done, and dusted."
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _FullTextEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: bytes) -> bytes:
        return pack_ids(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return [self.ids(text) for text in as_bytes(texts)]


class _CachedWordEncoder(dict):
    """Tokenizes each distinct word once and stores its token ids in a bounded cache."""

    def __init__(self, definition: str):
        self.whole = _FullTextEncoder(definition)
        self.merge = self.whole.tokenizer.model.tokenize
        self.ignores_case = self.whole.ids(_LETTERS) == self.whole.ids(_LETTERS.lower())

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = pack_ids([token.id for token in self.merge(word.decode())])
        elif word.isalpha() and self.ignores_case:
            ids = self[word.lower()]
        else:
            ids = self.whole.ids(word)
        if len(self) == _MAX_CACHED_WORDS:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            for _ in range(_MAX_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        data, lengths = flatten_bytes(texts)
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        splits = before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
        offsets = np.cumulative_sum(lengths, include_initial=True)
        buffers = map(
            pa.py_buffer,
            (
                offsets + np.searchsorted(splits, offsets),
                np.insert(data, splits, ord(" ")),
            ),
        )
        word_lists = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        words = word_lists.values.dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        ids_by_word = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids_by_word.take(words.indices)
        )
        return as_bytes(pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary())))


def encoder(
    spark: SparkSession, path: str, word_by_word: bool = False
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as token ids on executors, without adding special tokens.

    ``path`` is a ``tokenizers`` file local to the driver; its contents are broadcast to executors.

    ``word_by_word`` is many times faster, but requires a tokenizer that drops whitespace, splits
    periods and commas from preceding letters, and passes lowercase ASCII words to its model unchanged.
    Raises ``ValueError`` if this mode and full-text encoding give different ids for a probe text.
    """
    definition = Path(path).read_text("utf-8")
    encoder_cls = _CachedWordEncoder if word_by_word else _FullTextEncoder
    if word_by_word and (word_encoder := _CachedWordEncoder(definition))(
        pa.array([_PROBE_TEXT])
    ) != word_encoder.whole(pa.array([_PROBE_TEXT])):
        raise ValueError(f"{path} does not tokenize word by word")
    # Worker processes reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> list[bytes]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = encoder_cls(state["definition"])
        return state["encoder"](texts)

    return encode
