"""Hamming-distance self-join of 64-bit fingerprints, using a tree index in Gray code order.

When sorted by Gray rank, adjacent fingerprints share most leading bits. Consecutive fingerprints are
grouped into a node, which stores their common bits as a mask and a pattern; consecutive nodes are
grouped into parent nodes. If two patterns differ at a bit set in both masks, every pair of their
members differs at that bit. This lower bound on the distance never decreases down the tree, so a
node pair that exceeds the threshold is pruned along with its subtrees (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015). Levels above
a page are DataFrames traversed with joins; levels within a page are arrays.

With a single tree, each page would be compared with every page that has a similar prefix, and a
large table has hundreds of those. But if the bits are split into ``distance + 1`` bands, a matching
pair must agree on at least one. So one tree is built per band, with that band rotated to the front,
and any difference within the band also prunes the pair. A page is then compared only with its
neighbours, unless many fingerprints share a band value; those span several pages, which are pruned
by the distance bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundtrail.llm.components import union_components
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.ordering import number_rows
from fundtrail.sources.scratch import materialize

_ARRAY_FANOUT = 4
_PAIRS_PER_BATCH = 1 << 15
# A parent keeps the bits that are fixed to the same value in all of its children.
_COMMON_BITS_AGGS = {
    "mask": "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))",
    "pattern": "bit_and(pattern)",
}
_GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)


@dataclass(frozen=True)
class GrayIndex:
    """Index with ``page_size`` fingerprints per page and ``fanout`` children per node above the pages.

    Neither setting affects the result.
    """

    distance: int
    page_size: int = 1 << 14
    fanout: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.distance < 64 or self.page_size < 1 or self.fanout < 2:
            raise ValueError(
                "needs a distance of 0 to 63 bits, a positive page size and a fanout of at least 2"
            )

    @property
    def _stretch(self) -> int:
        return 64 // (self.distance + 1)

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` over distinct ``fingerprint`` values with the same components as all matching pairs.

        The matches for each page pair are reduced to a spanning forest in the task that finds them.
        """
        pages, num_pages = self.pages(fingerprints)
        pairs = self.close_pages(pages, num_pages)
        for side in ("a", "b"):
            pairs = pairs.join(
                pages.selectExpr("turn", f"node AS {side}", f"codes AS {side}_codes"),
                ["turn", side],
            )
        pairs = pairs.selectExpr(
            "turn", "a_codes", "if(a = b, NULL, b_codes) AS b_codes"
        )
        return pairs.mapInArrow(self._link_pages, "a bigint, b bigint")

    def pages(self, fingerprints: DataFrame) -> tuple[DataFrame, int]:
        """Return the pages for all rotations and the number of pages per rotation."""
        rotated = fingerprints.selectExpr(
            "fingerprint",
            f"explode(sequence(0, {self.distance * self._stretch}, {self._stretch})) AS turn",
        ).selectExpr(
            "turn",
            "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS pattern",
        )
        ranked = rotated.selectExpr("*", "pattern AS gray_rank")
        for shift in _GRAY_SHIFTS:
            ranked = ranked.withColumn(
                "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
            )
        numbered, total_rows = number_rows(ranked, ["turn", "gray_rank"], "position")
        rows_per_rotation = max(total_rows // (self.distance + 1), 1)
        leaves = numbered.selectExpr(
            "*",
            f"position % {rows_per_rotation} DIV {self.page_size} AS node",
            "-1L AS mask",
        )
        sorted_codes_expr = (
            "sort_array(collect_list(struct(position, pattern))).pattern"
        )
        pages = materialize(
            aggregate(
                leaves, ["turn", "node"], **_COMMON_BITS_AGGS, codes=sorted_codes_expr
            )
        )
        return pages, math.ceil(rows_per_rotation / self.page_size)

    def close_pages(self, nodes: DataFrame, count: int) -> DataFrame:
        """Return the candidate pairs ``a <= b`` among a level's ``count`` nodes that may contain matches."""
        if count == 1:
            return nodes.selectExpr("turn", "node AS a", "node AS b")
        children = nodes.selectExpr(
            "turn",
            "node AS child",
            "mask",
            "pattern",
            f"node DIV {self.fanout} AS node",
        )
        pairs = self.close_pages(
            aggregate(children, ["turn", "node"], **_COMMON_BITS_AGGS),
            math.ceil(count / self.fanout),
        )
        for side in ("a", "b"):
            child_df = children.selectExpr(
                "turn",
                f"node AS {side}",
                f"struct(child, mask, pattern) AS below_{side}",
            )
            pairs = pairs.join(child_df, ["turn", side])
        diff = "(below_a.pattern ^ below_b.pattern) & below_a.mask & below_b.mask"
        is_candidate = f"bit_count({diff}) <= {self.distance} AND shiftrightunsigned({diff}, {64 - self._stretch}) = 0"
        return (
            pairs.filter(is_candidate)
            .selectExpr("turn", "below_a.child AS a", "below_b.child AS b")
            .filter("a <= b")
        )

    def _link_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *pages in zip(*batch.columns):
                pages = [
                    page.values.to_numpy().view(np.uint64)
                    for page in pages
                    if page.is_valid
                ]
                codes = np.concatenate(pages)
                roots = np.arange(len(codes))
                for left, right in self.close_codes(pages[0], pages[-1]):
                    union_components(roots, left, right + len(codes) - len(pages[-1]))
                fingerprints = (
                    codes >> rotation.as_py() | codes << (64 - rotation.as_py()) % 64
                ).view(np.int64)
                has_parent = roots != np.arange(len(codes))
                yield pa.record_batch(
                    {
                        "a": fingerprints[roots[has_parent]],
                        "b": fingerprints[has_parent],
                    }
                )

    def close_codes(
        self, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse both pages' trees depth-first and yield the indices of matching pairs in bounded batches."""
        height = 1
        while _ARRAY_FANOUT ** (height - 1) < max(len(left_codes), len(right_codes)):
            height += 1
        left_levels = _build_levels(left_codes, height)
        right_levels = _build_levels(right_codes, height)
        left_child, right_child = np.divmod(np.arange(_ARRAY_FANOUT**2), _ARRAY_FANOUT)
        stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, left, right = stack.pop()
            (left_mask, left_pattern), (right_mask, right_pattern) = (
                left_levels[level],
                right_levels[level],
            )
            is_valid = (
                (left < len(left_mask))
                & (right < len(right_mask))
                & ((left <= right) | (left_codes is not right_codes))
            )
            left, right = left[is_valid], right[is_valid]
            diff = (
                (left_pattern[left] ^ right_pattern[right])
                & left_mask[left]
                & right_mask[right]
            )
            is_candidate = (np.bitwise_count(diff) <= self.distance) & (
                diff >> 64 - self._stretch == 0
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if level == 0:
                yield left, right
                continue
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                children = (
                    left[batch, None] * _ARRAY_FANOUT + left_child,
                    right[batch, None] * _ARRAY_FANOUT + right_child,
                )
                stack.append((level - 1, *map(np.ravel, children)))


def _build_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns for each level of a page's tree, from the leaf fingerprints to the root."""
    levels = [(~np.zeros_like(codes), codes)]
    while len(levels) < height:
        mask, pattern = levels[-1]
        starts = np.arange(0, len(mask), _ARRAY_FANOUT)
        and_bits = np.bitwise_and.reduceat(pattern, starts)
        or_bits = np.bitwise_or.reduceat(pattern, starts)
        levels.append(
            (np.bitwise_and.reduceat(mask, starts) & ~(and_bits ^ or_bits), and_bits)
        )
    return levels
