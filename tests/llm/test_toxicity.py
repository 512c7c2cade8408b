"""Tests for the subword toxicity classifier on held-out texts. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fundtrail.llm.subwords import SubwordBags
from tests.llm.corpus import make_random_words

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
VOCABULARY = make_random_words(400, seed=1)
INSULTS = ["blockheaded", "nincompoop", "scoundrel"]


def make_text(rng, insults):
    words = [*rng.choice(VOCABULARY, 60), *(rng.choice(insults, 3) if insults else [])]
    return " ".join(rng.permutation(words))


def test_subword_bags_average_over_character_ngrams():
    texts = ["Cat", "“ cat, CAT!", "cats", "ÉTÉ", "été", "", "..."]
    bags = SubwordBags.of(pa.array(texts), bucket_bits=20)
    cat, repeated, cats, upper, lower, empty, punctuation = (
        set(buckets) for buckets in bags.buckets_by_text()
    )
    assert (len(cat), len(cats), len(cat & cats), len(repeated - cat)) == (6, 10, 3, 1)
    assert upper == lower and len(lower) == 6 and empty == punctuation == set()
    np.testing.assert_allclose(bags.average(np.ones(1 << 20)), [1, 1, 1, 1, 1, 0, 0])
    values, weights = (
        np.random.default_rng(0).normal(size=size) for size in (1 << 20, len(texts))
    )
    assert bags.average(values) @ weights == pytest.approx(
        bags.spread(weights, 1 << 20) @ values
    )


def test_cross_entropy_gradient_matches_finite_difference():
    rng = np.random.default_rng(4)
    labels = np.array([1, 0, 0, 1])
    texts = pa.array(
        [make_text(rng, INSULTS), make_text(rng, None), "", "scoundrel scoundrel"]
    )
    buckets, bags = SubwordBags.of(texts, 10).compacted()
    weights, direction = rng.normal(size=(2, len(buckets)))

    def loss(params):
        return np.logaddexp(0, (1 - 2 * labels) * bags.average(params)).sum()

    gradient = bags.spread(
        1 / (1 + np.exp(-bags.average(weights))) - labels, len(buckets)
    )
    finite_difference = (
        loss(weights + 0.01 * direction) - loss(weights - 0.01 * direction)
    ) / 0.02
    assert gradient @ direction == pytest.approx(finite_difference, rel=1e-3)
