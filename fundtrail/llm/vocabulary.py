"""Build a vocabulary of token counts and ids from a corpus, and encode texts with it.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. The most frequent
tokens are shipped to the tasks; all others are looked up with a join, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundtrail.llm import documents
from fundtrail.llm.lots import rebatch
from fundtrail.llm.maxent import Tokens
from fundtrail.llm.words import Words, flatten_bytes, iter_text_chunks
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import salted_join
from fundtrail.operators.ordering import number_rows
from fundtrail.sources import files
from fundtrail.sources.scratch import materialize, temporary_folder

# Appended to every text. It cannot collide with a word because words are never empty.
END_TOKEN = ""

# Token ids are ordered by two-letter suffix, a proxy for language and grammar, and then by frequency.
_SUFFIX_KEY_EXPR = (
    "ascii(right(word, 1)) % 64 * 32 + ascii(right(word, 2)) % 32 AS ending"
)
_RARITY_EXPR = "-floor(8 * log2(n)) AS rarity"
# Much of the cost is per distinct word in a chunk, so these chunks are larger than the default.
_TEXT_CHUNK_BYTES = 12 << 20
_ENCODED_CHUNK_BYTES = 12 << 20
_ROWS_PER_BATCH = 5000
_INDEX_DTYPE = np.dtype("<i4")
_WRITE_OPTIONS = files.UNCOMPRESSED_OPTIONS | {"compression": "zstd"}


class DecodedTokens(NamedTuple):
    """A chunk's ``tokens`` and the corpus ``counts`` of its distinct token ids. Unknown tokens have id -1 and count 0."""

    tokens: Tokens
    counts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """``table`` stores every ``word`` with its count ``n`` and token id ``number``; ``common`` holds the most frequent.

    ``runs`` holds the ``words`` and ``tokens`` totals per suffix bucket (2048 in all) and log-frequency bucket
    (eight per doubling), in token id order. Its size is logarithmic in the corpus size.
    """

    table: DataFrame
    common: pa.Table
    runs: pa.Table

    @classmethod
    def count(cls, docs: DataFrame, max_common_words: int = 1 << 18) -> Vocabulary:
        """Build the vocabulary from the full text of every row, including duplicate rows.

        At most ``max_common_words`` words are shipped to the tasks.
        """
        with temporary_folder(docs.sparkSession) as folder:
            partial_counts = (
                documents.texts(docs)
                .select("text")
                .mapInArrow(_count_tokens, "word string, n bigint")
            )
            counts = files.write_parquet(
                aggregate(partial_counts, ["word"], n="sum(n)"),
                f"{folder}/counts",
                **_WRITE_OPTIONS,
            )
            table = number_rows(
                counts.selectExpr("*", _SUFFIX_KEY_EXPR, _RARITY_EXPR),
                ["ending", "rarity", "word"],
                "number",
            ).rows
        runs = aggregate(
            table, ["ending", "rarity"], words="count(*)", tokens="sum(n)"
        ).toArrow()
        runs = runs.sort_by([("ending", "ascending"), ("rarity", "ascending")])
        rarities, rarity_idx = np.unique(runs["rarity"].to_numpy(), return_inverse=True)
        rarity_cutoff = rarities[
            np.cumsum(np.bincount(rarity_idx, runs["words"].to_numpy()))
            > max_common_words
        ].min(initial=1)
        common = (
            table.filter(f"rarity < {rarity_cutoff}")
            .select("word", "n", "number")
            .toArrow()
            .combine_chunks()
        )
        return cls(table.select("word", "n", "number"), common, runs)

    @property
    def tokens(self) -> int:
        return int(self.runs["tokens"].to_numpy().sum())

    @property
    def words(self) -> int:
        return int(self.runs["words"].to_numpy().sum())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return a materialized table of each row's key, ``doc_id`` and encoded text, readable with ``decoder``."""
        schema = "doc_order bigint, text_hash bigint, doc_id bigint, text binary, rare_words string"
        encoded = documents.texts(docs).mapInArrow(
            partial(_encode_common_words, self.common["word"]), schema
        )
        with temporary_folder(docs.sparkSession) as folder:
            df = encoded.selectExpr("*", "monotonically_increasing_id() AS row_no")
            df = files.write_parquet(df, f"{folder}/placed", **_WRITE_OPTIONS)
            rare_words = df.filter("rare_words IS NOT NULL")
            rare_words = rare_words.selectExpr(
                "row_no", "posexplode(split(rare_words, ' ')) AS (at, word)"
            )
            matched = salted_join(rare_words, self.table, "row_no, at", ["word"])
            # Repartition first: the join spreads a text's words across all tasks, so map-side aggregation would not help.
            rare_by_row = aggregate(
                matched.repartition("row_no"),
                ["row_no"],
                rare="collect_list(struct(at, number, n))",
            )
            joined = df.join(rare_by_row.hint("merge"), "row_no", "left")
            return materialize(
                joined.select(*documents.KEY_COLUMNS, "doc_id", "text", "rare"),
                **_WRITE_OPTIONS,
            )

    def decoder(self) -> partial[Iterator[tuple[pa.RecordBatch, DecodedTokens]]]:
        """Return a function that decodes rows in chunks within a task. Chunk boundaries depend only on row order."""
        return partial(
            _decode, self.common["number"].to_numpy(), self.common["n"].to_numpy()
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's index into it, and the token count of each text."""
    words = Words.of(texts)
    lengths = np.bincount(words.text, minlength=len(texts))
    dictionary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return (
        dictionary,
        np.insert(words.code, np.cumsum(lengths), len(words.vocabulary)),
        lengths + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _TEXT_CHUNK_BYTES):
        dictionary, codes, _ = _tokenize(chunk["text"])
        yield pa.record_batch({"word": dictionary, "n": np.bincount(codes)})


def _encode_common_words(
    common: pa.ChunkedArray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each token as its index in ``common``. Other tokens become -1 and are listed in order in ``rare_words``."""
    for chunk in iter_text_chunks(batches, _TEXT_CHUNK_BYTES):
        dictionary, codes, lengths = _tokenize(chunk["text"])
        indices = (
            pc.index_in(dictionary, common)
            .fill_null(-1)
            .to_numpy()
            .astype(_INDEX_DTYPE)[codes]
        )
        offsets, rare_positions = np.cumulative_sum(
            lengths, include_initial=True
        ), np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        null_mask = pa.array(np.diff(rare_offsets) == 0)
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, dictionary.take(codes[rare_positions]), mask=null_mask
        )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in (*documents.KEY_COLUMNS, "doc_id")},
                "text": pa.array(
                    [
                        text_indices.tobytes()
                        for text_indices in np.split(indices, offsets[1:-1])
                    ],
                    pa.binary(),
                ),
                "rare_words": pc.binary_join(
                    rare_words, pa.scalar(" ", dictionary.type)
                ),
            }
        )


def _decode(
    common_numbers: np.ndarray,
    common_counts: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, DecodedTokens]]:
    for chunk in iter_text_chunks(
        rebatch(batches, _ROWS_PER_BATCH), _ENCODED_CHUNK_BYTES
    ):
        data, sizes = flatten_bytes(chunk["text"])
        indices = data.view(_INDEX_DTYPE).astype(np.intp)
        lengths = sizes // _INDEX_DTYPE.itemsize
        rare_positions = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(rare_positions, np.cumsum(lengths) - lengths)
        rare_idx, rare_token_ids, rare_counts = (
            field.to_numpy() for field in chunk["rare"].flatten().flatten()
        )
        matched_positions = rare_positions[
            rare_offsets[pc.list_parent_indices(chunk["rare"]).to_numpy()] + rare_idx
        ]
        # Lookup layout: common words, then matched rare words, then one final entry for all unknown words.
        token_ids = np.r_[common_numbers, rare_token_ids, -1]
        counts = np.r_[common_counts, rare_counts, 0]
        indices[matched_positions] = len(common_numbers) + np.arange(
            len(matched_positions)
        )
        is_used = np.zeros(len(token_ids), bool)
        codes = np.zeros(len(token_ids), np.intp)
        is_used[indices] = True
        distinct_ids, codes[is_used] = np.unique(
            token_ids[is_used], return_inverse=True
        )
        distinct_counts = np.zeros(len(distinct_ids), np.int64)
        distinct_counts[codes[is_used]] = counts[is_used]
        yield chunk, DecodedTokens(
            Tokens(codes.take(indices), distinct_ids, lengths), distinct_counts
        )
