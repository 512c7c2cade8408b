"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is aligned the same way, since a repeated word may be
    unique within the gap. A gap's common prefix is matched first, as is its common suffix unless the gap
    reaches the end of the text. If a gap has no unique common words, all its common words are candidates.
    """
    matches: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            matches.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
            and text_hi < len(text)
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            matches.append((text_hi, tmpl_hi))
        text_index, tmpl_index = _index_word_positions(
            text, text_lo, text_hi
        ), _index_word_positions(template, tmpl_lo, tmpl_hi)
        common = [
            (text_index[word], tmpl_index[word])
            for word in text_index
            if word in tmpl_index
        ]
        unique = [
            (text_pos, tmpl_pos)
            for text_pos, tmpl_pos in common
            if len(text_pos) == len(tmpl_pos) == 1
        ]
        anchors = longest_increasing_subsequence(
            [
                (i, j)
                for text_pos, tmpl_pos in unique or common
                for i in text_pos
                for j in tmpl_pos
            ]
        )
        matches += anchors
        if anchors:
            boundaries = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def _index_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    positions: dict[Hashable, list[int]] = {}
    for i in range(start, stop):
        positions.setdefault(words[i], []).append(i)
    return positions


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find a longest sequence of pairs that is strictly increasing in both positions, using patience sorting."""
    pile_tops: list[int] = []
    backpointers: list[tuple] = []
    for pair in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile : pile + 1] = [
            (pair, backpointers[pile - 1] if pile else None)
        ]
    subsequence = []
    node = backpointers[-1] if backpointers else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
