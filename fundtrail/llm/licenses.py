"""Detect license notices in documents by patience alignment against templates.

Text is tokenized into runs of letters and digits, with ASCII letters lowercased, so line breaks, comment
markers and punctuation are ignored. Coverage is aligned words / (template words + inserted words). Word
counts give an upper bound on coverage, so only the windows of a text that could reach the required
coverage are aligned.

Two licenses can differ by a single word. All numbers and qualifiers in a template must therefore align,
and the text must not contain additional qualifiers between the aligned words.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundtrail.llm.arrays import groups
from fundtrail.llm.license_notices import NOTICES, QUALIFIERS
from fundtrail.llm.patience import Pair, align
from fundtrail.llm.words import as_bytes, make_text_udf

MATCH_SCHEMA = "struct<license: string, coverage: double, matched_words: int, start: int, end: int>"

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        **dict.fromkeys(["matched_words", "start", "end"], pa.int32()),
    }
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# UTF-8 encodings of Latin-1 symbols (including no-break space) and Unicode spaces, dashes and quotes.
_MULTIBYTE_SEPARATORS = (
    re.compile(rb"\xc2[\xa0-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
_UNKNOWN_WORD = -1


class Match(NamedTuple):
    """A license match. ``start`` and ``end`` are word offsets internally and character offsets in the output."""

    coverage: float
    matched_words: int
    start: int
    end: int
    license: str

    @property
    def net_words(self) -> int:
        return 2 * self.matched_words - round(self.matched_words / self.coverage)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_coverage: float = 0.85,
    stretch: float = 1.5,
) -> DataFrame:
    """Add a ``licenses`` column listing each text's notices in order, with 0-based, end-exclusive character spans.

    ``templates`` holds (license, notice text) pairs. A match must cover at least ``min_coverage`` of a
    template within a window of ``stretch`` times the template length. Overlaps are resolved by net word count
    (aligned minus missing and inserted), with ties broken by higher coverage, earlier position and license name.
    Adjacent copies of a notice are both reported.

    Null and empty texts have no matches. Each row is scanned independently and in full, including duplicates,
    and empty input gives empty output. Input columns are preserved, but an existing ``licenses`` is overwritten.
    """
    if not 0 < min_coverage <= 1 <= stretch:
        raise ValueError("needs 0 < min_coverage <= 1 <= stretch")
    scanner = _Scanner(templates, min_coverage, stretch)
    return docs.withColumn(
        "licenses", make_text_udf(scanner, f"array<{MATCH_SCHEMA}>")("text")
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace separators with spaces, preserving byte offsets."""
    for separator in _MULTIBYTE_SEPARATORS:
        text = separator.sub(lambda match: b" " * len(match[0]), text)
    return text.translate(_NORMALIZATION_TABLE)


class _Template:
    def __init__(
        self,
        name: str,
        words: list[bytes],
        codes: dict[bytes, int],
        min_coverage: float,
        stretch: float,
    ):
        self.license = name
        self.words = [codes[word] for word in words]
        self.min_coverage = min_coverage
        self.needed = math.ceil(min_coverage * len(words) - 1e-9)
        self.reach = math.ceil(stretch * len(words))
        self.counts = np.bincount(self.words, minlength=len(codes))
        self.qualifiers = {codes[word.encode()] for word in QUALIFIERS}
        self.required = {
            i
            for i, word in enumerate(words)
            if word.isdigit() or codes[word] in self.qualifiers
        }

    def may_occur(self, word_counts: np.ndarray) -> bool:
        """Return whether texts with these word counts could contain this notice."""
        has_required = all(word_counts[self.words[i]] for i in self.required)
        return (
            has_required and np.minimum(word_counts, self.counts).sum() >= self.needed
        )

    def starts(self, positions: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough template words, capping each word at its template count."""
        in_template = self.counts[codes] > 0
        positions = positions[in_template]
        codes = codes[in_template]
        end_positions = positions[self.needed - 1 :]
        start_idx = np.flatnonzero(
            end_positions - positions[: len(end_positions)] < self.reach
        )
        if not len(start_idx):
            return start_idx
        stop_idx = np.searchsorted(positions, positions[start_idx] + self.reach)
        upper_bound = np.zeros(len(start_idx), np.int64)
        for word in set(self.words):
            word_idx = np.flatnonzero(codes == word)
            upper_bound += np.minimum(
                np.searchsorted(word_idx, stop_idx)
                - np.searchsorted(word_idx, start_idx),
                self.counts[word],
            )
        return positions[start_idx[upper_bound >= self.needed]]

    def matches(
        self, codes: np.ndarray, starts: np.ndarray, text: range
    ) -> Iterator[Match]:
        """Yield this template's matches in one text.

        Windows overlap by more than the notice length, so a notice needs only a few alignments
        rather than one per candidate start.
        """
        start = starts[0]
        while start <= starts[-1]:
            start = int(starts[np.searchsorted(starts, start)])
            pairs = self._aligned(codes, start, text.stop)
            # Realign: a window that starts early may truncate the notice or contain its leading words twice.
            if (
                self.needed <= 2 * len(pairs) < 2 * len(self.words)
                and pairs[0][0] - pairs[0][1] != start
            ):
                realigned = self._aligned(
                    codes, max(pairs[0][0] - pairs[0][1], text.start), text.stop
                )
                pairs = max(realigned, pairs, key=len)
            start += max((self.reach - len(self.words)) // 2, 1)
            if match := self._judged(codes, pairs):
                start = max(start, match.end)
                yield match

    def _aligned(self, codes: np.ndarray, start: int, text_end: int) -> list[Pair]:
        """Align a window to the template, trimming matches at either end that cost more insertions than they gain."""
        pairs = align(
            codes[start : min(start + self.reach, text_end)].tolist(), self.words
        )
        if not pairs:
            return []
        insertions = np.cumsum(
            np.diff(
                [pos - template_pos for pos, template_pos in [pairs[0], *pairs]]
            ).clip(min=0)
        )
        scores = np.arange(len(pairs)) - insertions
        last = (
            len(pairs) - 1 - np.argmax((scores - np.minimum.accumulate(scores))[::-1])
        )
        return [
            (start + pos, template_pos)
            for pos, template_pos in pairs[np.argmin(scores[: last + 1]) : last + 1]
        ]

    def _judged(self, codes: np.ndarray, pairs: list[Pair]) -> Match | None:
        if len(pairs) < self.needed or self.required.difference(
            template_pos for _, template_pos in pairs
        ):
            return None
        insertions = 0
        for (pos, template_pos), (next_pos, next_template_pos) in pairwise(pairs):
            if next_pos > pos + 1 and self.qualifiers.intersection(
                codes[pos + 1 : next_pos].tolist()
            ):
                return None
            insertions += max((next_pos - pos) - (next_template_pos - template_pos), 0)
        coverage = len(pairs) / (len(self.words) + insertions)
        if coverage < self.min_coverage - 1e-9:
            return None
        return Match(coverage, len(pairs), pairs[0][0], pairs[-1][0] + 1, self.license)


class _Scanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, stretch: float
    ):
        template_words = [
            _normalize_text(notice.encode()).split() for _, notice in templates
        ]
        if not all(template_words):
            raise ValueError("every template needs at least one word")
        known_words = set(map(str.encode, QUALIFIERS)).union(*template_words)
        codes = {word: code for code, word in enumerate(sorted(known_words))}
        self.vocabulary = pa.array(list(codes), pa.string())
        self.templates = [
            _Template(license_id, words, codes, min_coverage, stretch)
            for (license_id, _), words in zip(templates, template_words)
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        raw_texts = as_bytes(texts)
        normalized = [_normalize_text(text) for text in raw_texts]
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(
                pa.array(normalized, pa.binary()).view(pa.string())
            )
        )
        offsets = words.offsets.to_numpy()
        codes = (
            pc.index_in(words.flatten(), self.vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        positions = np.flatnonzero(codes != _UNKNOWN_WORD)
        known_codes = codes[positions]
        word_counts = np.bincount(known_codes, minlength=len(self.vocabulary))

        matches_by_row: list[set[Match]] = [set() for _ in raw_texts]
        for template in self.templates:
            if template.may_occur(word_counts):
                starts = template.starts(positions, known_codes)
                for row, idx in groups(
                    np.searchsorted(offsets, starts, side="right") - 1
                ):
                    matches_by_row[row].update(
                        template.matches(
                            codes, starts[idx], range(offsets[row], offsets[row + 1])
                        )
                    )
        results = [
            list(_resolve_matches(matches, *row)) if matches else []
            for matches, *row in zip(
                matches_by_row, raw_texts, normalized, offsets.tolist()
            )
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))


def _resolve_matches(
    matches: set[Match], text: bytes, normalized: bytes, word_offset: int
) -> Iterator[dict]:
    """Select the best non-overlapping matches and convert their spans to character offsets."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False, append=False
        )
    )
    is_lead_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    spans = np.r_[0, np.cumsum(is_lead_byte)][boundaries].reshape(-1, 2)
    is_covered = np.zeros(len(spans), bool)
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.net_words, -match.coverage, *match[2:])
    ):
        words = slice(match.start - word_offset, match.end - word_offset)
        if not is_covered[words].any():
            is_covered[words] = True
            selected.append(
                match._replace(
                    start=spans[words.start, 0], end=spans[words.stop - 1, 1]
                )
            )
    return (
        match._asdict() for match in sorted(selected, key=lambda match: match.start)
    )
