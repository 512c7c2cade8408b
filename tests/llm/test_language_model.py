"""Tests for language model counts, scores, normalization and held-out performance."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from fundtrail.llm.arrays import splitmix64
from fundtrail.llm.language_model import LanguageModel, LanguageModelSettings
from fundtrail.llm.maxent import FEATURES, MaxEnt, Tokens
from fundtrail.llm.vocabulary import END_TOKEN, Vocabulary
from fundtrail.llm.word_classes import WordClasses
from tests.llm.corpus import EDGE_CASE_ROWS, make_random_words, sort_rows

VOCABULARY = sorted(set(make_random_words(60, seed=3)))
# Each synthetic word appears only after its own cue token, and all share the same suffix.
CUE_TO_WORD = {f"cue{n}": f"w{n}ing" for n in range(2000)}


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END_TOKEN,
    ]


def assert_base_scores(actual, training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 0.1) / total) for n in freqs),
            )
        )
    actual = sort_rows(actual.select("doc_id", "n_tokens", "n_known", "base_score"))
    assert [row[:3] for row in actual] == [row[:3] for row in sort_rows(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sort_rows(expected)], rel=1e-10
    )


def make_skip_gram_text(rng):
    """Generate text in which each word depends only on the word two positions earlier."""
    word_ids = list(rng.integers(len(VOCABULARY), size=2))
    while len(word_ids) < 8:
        word_ids.append((word_ids[-2] + 1) % len(VOCABULARY))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def reference_log10_prob(model, token_ids):
    """Return the log10 probability of a text's in-vocabulary tokens, one softmax at a time in double precision."""
    hashes = model.feature_hashes(
        Tokens.of(np.array(token_ids), np.array([len(token_ids)]))
    ).T.tolist()
    table_size = len(model.weights) // len(FEATURES)
    log_prob = 0.0
    for token_id, features in zip(token_ids, hashes):
        low = np.array([0])
        high = model.classes.words[-1:].astype(int)
        while token_id >= 0 and high - low > 1:
            (bounds,), (key,) = model.classes.cut(low, high), splitmix64(
                splitmix64(low) + high.astype(np.uint64)
            )
            rows = [
                (i << 32 | (h ^ int(key)) * 0x9E3779B1 % 2**32) * table_size >> 32
                for i, h in enumerate(features)
            ]
            logits = model.weights[rows].sum(0, dtype=float)
            node = 1
            while len(bounds) > 2:
                middle = len(bounds) // 2
                odds = np.diff(
                    model.classes.mass_before(bounds[[0, middle, -1]])
                ) * np.exp([0, logits[node]])
                branch = int(token_id >= bounds[middle])
                log_prob += math.log10(odds[branch] / odds.sum())
                bounds = bounds[branch * middle :][: middle + 1]
                node = 2 * node + branch
            low, high = bounds[:1], bounds[1:]
    return log_prob


@pytest.fixture(scope="module")
def training_rows():
    rng = np.random.default_rng(0)
    texts = [make_skip_gram_text(rng) for _ in range(20_000)] + [
        f"{cue} {word}" for cue, word in CUE_TO_WORD.items()
    ] * 10
    return [*enumerate(texts, 10_000), *EDGE_CASE_ROWS[:-1]]


def fit_model(docs_df, common_words):
    vocabulary = Vocabulary.count(docs_df, common_words)
    return LanguageModel.fit(
        vocabulary,
        vocabulary.encode(docs_df),
        LanguageModelSettings(task_tokens=50_000),
    )


def test_weight_update_matches_log_likelihood_gradient():
    rng = np.random.default_rng(2)
    token_ids = [0, 41, 7, -1, 41, 299, 0, 41]
    model = MaxEnt.untrained(
        WordClasses.of_runs([1, 9, 290], [500.0, 400.0, 300.0]), table_bits=3
    )
    model.weights[:, 1:] = rng.normal(size=model.weights[:, 1:].shape)
    old_weights = model.weights.astype(float)
    direction = rng.normal(size=model.weights.shape)
    model.learn(Tokens.of(np.array(token_ids), np.array([8])), rate=2.0, inertia=5.0)
    learning_rates = 2.0 * np.repeat([0.5, 1.0, 1.5, 2.0], [2, 2, 4, 8])
    gradient = (
        (model.weights - old_weights) * (5.0 + model.visits[:, None]) / learning_rates
    )
    ll_plus, ll_minus = (
        reference_log10_prob(
            model._replace(weights=old_weights + h * direction), token_ids
        )
        for h in (1e-5, -1e-5)
    )
    assert (gradient * direction).sum() == pytest.approx(
        (ll_plus - ll_minus) * math.log(10) / 2e-5, rel=1e-3
    )


def test_visit_counts_stay_exact_beyond_32_bits_and_extreme_weights_stay_finite():
    model = MaxEnt.untrained(WordClasses.of_runs([1, 9], [500.0, 400.0]), table_bits=3)
    tokens = Tokens.of(np.arange(5000) % 10, np.array([5000]))
    model.visits[:], model.weights[:, 1:] = 2.0**40, 100
    model.learn(tokens, rate=2.0, inertia=5.0)
    assert (model.visits - 2.0**40).sum() == 5000 * len(
        FEATURES
    ) and not model.weights[:, 0].any()
    assert (
        np.isfinite(model.weights).all()
        and np.isfinite(model.log_probabilities(tokens)).all()
    )


def test_word_paths_are_unique_in_large_vocabulary():
    classes = WordClasses.of_runs([1, 1000, 10**10], [3e10, 5e10, 1.1e10])
    paths = classes.paths(np.r_[0:1500, 10**10 - 500 : 10**10 + 1001])
    word_paths = [tuple(paths.branch[steps[steps >= 0]]) for steps in paths.steps]
    assert (
        len(set(word_paths)) == len(word_paths)
        and len(word_paths[0]) == 1
        and max(map(len, word_paths)) <= 12
    )
