"""Tests for patience alignment and license notice detection in synthetic texts."""

from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import licenses
from fundtrail.llm.license_notices import NOTICES
from fundtrail.llm.patience import align, longest_increasing_subsequence

MIT = max((template for name, template in NOTICES if name == "MIT"), key=len)
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@DETERMINISTIC_SETTINGS
@given(st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), max_size=8))
def test_longest_increasing_subsequence_matches_brute_force_length(pairs):
    candidates = (
        candidate
        for size in range(len(pairs) + 1)
        for candidate in combinations(sorted(pairs), size)
    )
    actual = longest_increasing_subsequence(list(pairs))
    assert (
        rises(actual)
        and set(actual) <= pairs
        and len(actual) == max(map(len, filter(rises, candidates)))
    )


@DETERMINISTIC_SETTINGS
@given(st.text("abcd"), st.text("abcd"))
def test_align_matches_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert rises(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert bool(pairs) == bool(set(text) & set(template)) and len(
        align(text, text)
    ) == len(text)


def test_align_anchors_on_unique_tokens_and_matches_repeated_tokens_in_gaps():
    text = "x the y cat x the y dog x".split()
    template = "z the z cat z the z dog z".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5), (7, 7)]
    assert align("moved a b c".split(), "a b c moved".split()) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_scanner_uses_bounded_alignment_calls_per_notice(monkeypatch):
    calls = []
    monkeypatch.setattr(
        licenses, "align", lambda *args: calls.append(1) or align(*args)
    )
    (matches,) = licenses._Scanner(NOTICES, 0.85, 1.5)(
        pa.array([f"{MIT}\n" * 200])
    ).to_pylist()
    assert [(match["license"], match["coverage"]) for match in matches] == [
        ("MIT", 1.0)
    ] * 200 and len(calls) < 5 * 200
