"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from fundtrail.llm import documents
from fundtrail.llm.components import connected_components
from fundtrail.llm.gray_index import GrayIndex
from fundtrail.llm.words import as_bytes, make_text_udf
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup
from fundtrail.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1
_DOCUMENT_STRUCT = "struct(doc_order, text_hash, doc_id)"


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Words are split on ASCII whitespace and only A-Z is lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, as_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
            set_bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            text_votes += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return pa.array(np.packbits(bit_votes > 0).view("<i8"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, index: GrayIndex = GrayIndex(2)
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``index.distance``. They are
    deduplicated before the search, so exact duplicates generate no extra candidate pairs.

    Texts with no words have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. A null id is used as ``component_id`` only if the component has no other id. Empty
    input produces empty output. Other columns are ignored.
    """
    clustered = _with_representatives(docs, shingle_words, index)
    return clustered.selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, index: GrayIndex = GrayIndex(2)
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``: the earliest document, with all its columns."""
    keys_to_keep = (
        _with_representatives(docs, shingle_words, index)
        .filter(f"leader <=> {_DOCUMENT_STRUCT}")
        .select(*documents.KEY_COLUMNS)
    )
    representatives = documents.wrap_rows(docs).join(
        keys_to_keep, documents.KEY_COLUMNS, "left_semi"
    )
    return documents.unwrap_rows(
        top_n_per_group(representatives, documents.KEY_COLUMNS, "doc_order", 1)
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, index: GrayIndex
) -> DataFrame:
    hashed = (
        documents.texts(docs)
        .withColumn("fingerprint", fingerprint("text", shingle_words))
        .drop("text")
    )
    hashed = materialize(hashed)
    distinct = materialize(
        aggregate(
            hashed,
            ["fingerprint"],
            leader=f"min({_DOCUMENT_STRUCT})",
            copies="count(*)",
        )
    )
    roots = connected_components(index.spanning_links(distinct)).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    by_root = Lookup(
        materialize(aggregate(duplicates, ["root"], leader="min(leader)")), ["root"]
    )
    by_fingerprint = materialize(
        by_root.attach(duplicates.select("fingerprint", "root"), "fingerprint").drop(
            "root"
        )
    )
    clustered = Lookup(by_fingerprint, ["fingerprint"]).attach(hashed, "doc_order")
    return clustered.withColumn("leader", expr(f"coalesce(leader, {_DOCUMENT_STRUCT})"))
