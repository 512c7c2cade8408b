"""Tests for Block-Max MaxScore against brute-force BM25 scoring."""

import math
import re
from collections import Counter, defaultdict
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundtrail.llm import max_score, postings
from fundtrail.llm.lexical_search import Bm25
from tests.llm.corpus import make_random_words, sort_rows

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
WORDS = make_random_words(400, seed=1)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(docs, queries, k, k1, b):
    bags = [(doc_id, bag) for doc_id, text in docs if (bag := Counter(tokenize(text)))]
    num_docs = len(bags)
    num_tokens = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    length_norms = [
        100 - b + b * bag.total() * num_docs // num_tokens for _, bag in bags
    ]
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    query_terms, hits = defaultdict(set), []
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        scores = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * bag[t] // (1000 * bag[t] + k1 * norm))
                    for t in terms & bag.keys()
                ),
            )
            for (doc_id, bag), norm in zip(bags, length_norms)
        ]
        scores.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], 1)
            if hit[1] > 0
        ]
    return sort_rows(hits)


def make_zipf_text(rng, num_words):
    return " ".join(WORDS[rank % len(WORDS)] for rank in rng.zipf(1.3, num_words))


@given(st.lists(st.integers(0, 2**31 - 1)))
def test_varbyte_encoding_round_trips(values):
    encoded, lengths = postings.encode_varbyte(np.array(values, np.int32))
    assert postings.decode_varbyte(encoded).tolist() == values
    assert lengths.tolist() == [
        max(math.ceil(value.bit_length() / 7), 1) for value in values
    ]


def test_block_max_pruning_skips_blocks_of_non_essential_posting_list(monkeypatch):
    num_docs = 64 * 200
    rare_term_docs = np.arange(0, 64 * 200, 25)
    term_ids = np.repeat([0, 1], [num_docs, len(rare_term_docs)])
    doc_ids = np.r_[np.arange(num_docs), rare_term_docs]
    # The common term has a high tf only in the first and last blocks, so its list-level upper bound prunes nothing.
    tf = np.where(
        term_ids == 0, np.select([doc_ids < 64, doc_ids == num_docs - 1], [5, 50], 1), 1
    )
    impact_fn = partial(Bm25().impact, np.full(num_docs, 100))
    compressed = postings.compress_postings(term_ids, doc_ids, tf, impact_fn)
    arrays = {
        name: np.frombuffer(compressed[name], dtype)
        for name, dtype in postings.STORED_DTYPES.items()
    }
    shard = postings.Postings(arrays, np.arange(2), num_docs, impact_fn)
    decompressed = set()
    decompress = shard.decompress
    monkeypatch.setattr(
        shard,
        "decompress",
        lambda blocks: decompressed.update(blocks.tolist()) or decompress(blocks),
    )

    (hits,) = max_score.find_top_k_documents(
        shard, np.array([0, 0]), np.array([0, 1]), np.array([10, 900]), k=3
    )
    assert hits.doc.tolist() == [0, 25, 50]
    assert {block for block in decompressed if block < 200} == {0, 1, 199}
