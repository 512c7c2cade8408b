"""Cosine similarity self-join using the epsilon grid order algorithm (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2 * c)`` of each
other, and so do their projections. Vectors are sorted by label and by grid cell (of width ``epsilon``) on
the leading principal axes, and intervals of the sorted sequence are joined recursively. An interval pair
is pruned when its label ranges are disjoint or its bounding boxes are more than ``epsilon`` apart, which
always holds when a full cell separates them. It is linked in bulk when its bounding spheres are close
enough, so clusters of near-duplicates need no pairwise comparisons. The recursion runs as one Spark join
per level down to pages, then continues within a task for each page pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, posexplode, struct

from fundtrail.functions import literals
from fundtrail.llm.components import union_components
from fundtrail.llm.lots import rebatch
from fundtrail.llm.sampling import hash_sample
from fundtrail.llm.vector_search import to_matrix
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.ordering import number_rows
from fundtrail.sources.scratch import materialize

FAN_OUT = 16
LEAF_SIZE = 256

# Cosine margin applied to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9
_EXTENT_SCHEMA = (
    "low array<double>, high array<double>, centre array<double>, radius double"
)
_PAGE_FIELDS = ("nodes", "labels", "copies", "vectors")


@dataclass(frozen=True)
class GridOrderJoin:
    """Similarity self-join that links vectors with the same label and a cosine of at least ``min_cosine``.

    The principal axes are fitted on at most ``sample_size`` vectors. Only ``min_cosine`` affects the result.
    """

    min_cosine: float = 0.98
    grid_dimensions: int = 24
    page_size: int = 4096
    sample_size: int = 4096

    def __post_init__(self) -> None:
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.grid_dimensions, self.page_size, self.sample_size) < 1
        ):
            raise ValueError("needs a cosine from -1 to 1 and positive sizes")

    @property
    def epsilon(self) -> float:
        """Distance above which two unit vectors are never linked."""
        return (2 - 2 * (self.min_cosine - _TOLERANCE)) ** 0.5

    @property
    def sure_within(self) -> float:
        """Distance below which two unit vectors are guaranteed to meet the similarity threshold."""
        return max(2 - 2 * (self.min_cosine + _TOLERANCE), 0) ** 0.5

    def link(self, vectors_df: DataFrame) -> DataFrame:
        """Self-join a materialized table of ``node``, ``label``, ``copies`` and a finite, non-zero ``embedding``.

        Returns a few ``(node, reach, peer)`` rows per node instead of every matching pair. A node's ``reach``
        values sum to the total ``copies`` of all nodes linked to it, including itself, and the ``(node, peer)``
        edges span the connected components.
        """
        n_vectors, n_dims = vectors_df.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        if not n_vectors:
            return vectors_df.selectExpr("node", "copies AS reach", "node AS peer")
        axes = self._principal_axes(vectors_df, n_vectors, n_dims)
        pages, intervals, n_pages = self._pages(vectors_df, axes)
        candidate_pairs, bulk_links = self._join_intervals(intervals, n_pages)

        page_data = intervals.select("interval", "page").join(
            pages.select("page", *_PAGE_FIELDS), "page"
        )
        pairs = candidate_pairs.repartition(
            int(vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "a",
            "b",
        )
        for side in "ab":
            page = struct(*_PAGE_FIELDS).alias(f"of_{side}")
            pairs = pairs.join(
                page_data.select(col("interval").alias(side), page), side
            )
        pairwise_edges = pairs.mapInArrow(
            partial(_join_pages, self, axes), "node bigint, reach bigint, peer bigint"
        )
        intra_page_edges = bulk_links.join(
            page_data.select("interval", "nodes"), "interval"
        )
        intra_page_edges = intra_page_edges.selectExpr(
            "explode(nodes) AS node", "reach", "nodes[0] AS peer"
        )
        inter_page_edges = bulk_links.join(intervals, "interval").selectExpr(
            "anchor", "0L", "explode(peers)"
        )
        return pairwise_edges.union(intra_page_edges).union(inter_page_edges)

    def _principal_axes(
        self, vectors_df: DataFrame, n_vectors: int, n_dims: int
    ) -> np.ndarray:
        sample = (
            hash_sample(vectors_df, ["embedding"], self.sample_size, n_vectors)
            .select("embedding")
            .toArrow()
        )
        unit_vectors = _Vectors.of(to_matrix(sample["embedding"], n_dims)).units
        return (
            np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
            .Vh[: self.grid_dimensions]
            .T
        )

    def _pages(
        self, vectors_df: DataFrame, axes: np.ndarray
    ) -> tuple[DataFrame, DataFrame, int]:
        """Sort the vectors in grid order and split them into pages.

        Returns the pages, their extents (numbered sequentially in ``interval``) and the page count.
        """
        epsilon = self.epsilon

        @arrow_udf("array<int>")
        def compute_grid_cells(embedding: pa.Array) -> pa.Array:
            cells = np.floor(
                _Vectors.of(to_matrix(embedding, len(axes))).units @ axes / epsilon
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
            )

        sorted_df = vectors_df.orderBy("label", compute_grid_cells("embedding"), "node")
        sorted_df = sorted_df.selectExpr(
            "node",
            "label",
            "copies",
            "embedding",
            "monotonically_increasing_id() AS place",
        )
        list_schema = f"nodes array<bigint>, labels array<{dict(vectors_df.dtypes)['label']}>, copies array<bigint>"
        build_pages = partial(_build_pages, self.page_size, axes)
        pages = materialize(
            sorted_df.mapInArrow(
                build_pages,
                f"page bigint, {list_schema}, vectors binary, {_EXTENT_SCHEMA}",
            )
        )
        extents = pages.selectExpr(
            f"* EXCEPT ({', '.join(_PAGE_FIELDS)})",
            "array_min(labels) AS first_label",
            "array_max(labels) AS last_label",
            "aggregate(copies, 0L, (total, n) -> total + n) AS weight",
            "nodes[0] AS anchor",
        )
        return pages, *number_rows(extents, ["page"], "interval")

    def _join_intervals(
        self, page_extents: DataFrame, n_pages: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate page pairs to compare, and each page's ``reach`` and ``peers`` from bulk links."""
        levels = [page_extents]
        while FAN_OUT ** len(levels) < n_pages:
            levels.append(materialize(_merge_extents(levels[-1])))
        axis_gaps = "transform(x.low, (low, axis) -> greatest(low - y.high[axis], y.low[axis] - x.high[axis], 0D))"
        max_distance = f"{_l2_distance('x.centre', 'y.centre')} + x.radius + y.radius"
        is_candidate = f"""x.first_label <= y.last_label AND y.first_label <= x.last_label
                       AND {_l2_norm(axis_gaps)} <= {literals.double(self.epsilon)}"""
        is_bulk_link = f"""x.first_label = y.last_label AND y.first_label = x.last_label
                       AND {max_distance} < {literals.double(self.sure_within)}"""

        pairs = page_extents.sparkSession.range(1).selectExpr("0L AS a", "0L AS b")
        bulk_links_by_level = []
        for level, intervals in reversed(list(enumerate(levels))):
            for side, alias in ("ax", "by"):
                pairs = pairs.withColumn(side, explode(_child_intervals(side, FAN_OUT)))
                pairs = pairs.join(
                    intervals.selectExpr(
                        f"interval AS {side}", f"struct(*) AS {alias}"
                    ),
                    side,
                )
            pairs = pairs.filter(f"a <= b AND {is_candidate}")
            symmetric_links = "array(struct(a interval, y.weight, y.anchor), struct(b interval, x.weight, x.anchor))"
            pairs = materialize(
                pairs.selectExpr(
                    "a",
                    "b",
                    f"if({is_bulk_link}, array_distinct({symmetric_links}), NULL) AS whole",
                )
            )
            bulk_links = aggregate(
                pairs.selectExpr("inline(whole)"),
                ["interval"],
                reach="sum(weight)",
                peers="collect_set(anchor)",
            )
            page_links = bulk_links.select(
                "*",
                posexplode(_child_intervals("interval", FAN_OUT**level)).alias(
                    "at", "page"
                ),
            )
            bulk_links_by_level.append(
                page_links.selectExpr(
                    "page AS interval",
                    "reach",
                    "if(at = 0, peers, array(peers[0])) peers",
                )
            )
            pairs = pairs.filter("whole IS NULL").select("a", "b")
        bulk_links = reduce(DataFrame.union, bulk_links_by_level)
        return pairs, aggregate(
            bulk_links,
            ["interval"],
            reach="sum(reach)",
            peers="flatten(collect_list(peers))",
        )


def _l2_norm(array: str) -> str:
    return f"sqrt(aggregate({array}, 0D, (total, value) -> total + value * value))"


def _l2_distance(left: str, right: str) -> str:
    return _l2_norm(f"zip_with({left}, {right}, (p, q) -> p - q)")


def _child_intervals(interval_col: str, n_children: int) -> Column:
    return F.sequence(
        col(interval_col) * n_children, col(interval_col) * n_children + n_children - 1
    )


def _merge_extents(intervals: DataFrame) -> DataFrame:
    """Merge the extents of every ``FAN_OUT`` consecutive intervals into a parent extent."""
    merged = aggregate(
        intervals,
        [f"interval DIV {FAN_OUT} AS interval"],
        first_label="min(first_label)",
        last_label="max(last_label)",
        weight="sum(weight)",
        anchor="min(anchor)",
        parts="collect_list(struct(low, high, centre, radius))",
    )
    return merged.selectExpr(
        "* EXCEPT (parts)",
        "aggregate(parts, parts[0].low, (low, part) -> zip_with(low, part.low, (p, q) -> least(p, q))) AS low",
        "aggregate(parts, parts[0].high, (high, part) -> zip_with(high, part.high, (p, q) -> greatest(p, q))) AS high",
        "parts[0].centre AS centre",
        f"array_max(transform(parts, part -> {_l2_distance('part.centre', 'parts[0].centre')} + part.radius)) AS radius",
    )


class _Vectors(NamedTuple):
    scaled: np.ndarray
    lengths: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _Vectors:
        """Normalize the vectors. Scaling by a power of two first preserves cosines and avoids overflow and underflow."""
        vectors = vectors.astype(np.float64)
        scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(scaled, axis=1)
        return cls(scaled, norms, scaled / norms[:, None])


class _Extent(NamedTuple):
    """Bounding sphere of a set of unit vectors and bounding box of their projections."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float

    @classmethod
    def of(cls, unit_vectors: np.ndarray, axes: np.ndarray) -> _Extent:
        projected = unit_vectors @ axes
        centre = unit_vectors.mean(axis=0)
        return cls(
            projected.min(axis=0),
            projected.max(axis=0),
            centre,
            np.linalg.norm(unit_vectors - centre, axis=1).max(),
        )

    def least_distance(self, other: _Extent) -> float:
        return np.linalg.norm(
            np.maximum(self.low - other.high, other.low - self.high).clip(min=0)
        )

    def greatest_distance(self, other: _Extent) -> float:
        return np.linalg.norm(self.centre - other.centre) + self.radius + other.radius


def _build_pages(
    page_size: int, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, page_size):
        vectors = to_matrix(batch["embedding"], len(axes))
        vectors = vectors if vectors.dtype == np.float32 else vectors.astype(np.float64)
        list_columns = (
            pa.ListArray.from_arrays([0, len(batch)], batch[name])
            for name in ("node", "label", "copies")
        )
        extent = _Extent.of(_Vectors.of(vectors).units, axes)
        columns = [
            batch["place"][:1],
            *list_columns,
            [vectors.tobytes()],
            *([value] for value in extent),
        ]
        yield pa.record_batch(columns, names=["page", *_PAGE_FIELDS, *_Extent._fields])


def _join_pages(
    join: GridOrderJoin, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            pages = (
                [pair["of_a"]]
                if pair["a"] == pair["b"]
                else [pair["of_a"], pair["of_b"]]
            )
            nodes, labels, copies = (
                pa.concat_arrays([page[name].values for page in pages])
                for name in _PAGE_FIELDS[:3]
            )
            buffer = b"".join(page["vectors"].as_buffer() for page in pages)
            vectors = np.frombuffer(
                buffer, f"f{len(buffer) // len(nodes) // len(axes)}"
            ).reshape(len(nodes), -1)
            sequence = JoinSequence(
                join,
                axes,
                vectors,
                labels.dictionary_encode().indices.to_numpy(),
                copies.to_numpy(),
            )
            sequence.join(
                range(len(pages[0]["nodes"])),
                range(len(nodes) - len(pages[-1]["nodes"]), len(nodes)),
            )
            nodes = nodes.to_numpy()
            linked = np.flatnonzero(sequence.reach)
            edges = {
                "node": nodes[linked],
                "reach": sequence.reach[linked],
                "peer": nodes[sequence.roots[linked]],
            }
            yield pa.record_batch(edges)


def _split_span(span: range) -> list[range]:
    return (
        [span]
        if len(span) <= LEAF_SIZE
        else [span[: len(span) // 2], span[len(span) // 2 :]]
    )


class JoinSequence:
    """In-memory join over the vectors of one or two pages, tracking ``reach`` and connected components (``roots``)."""

    def __init__(
        self,
        settings: GridOrderJoin,
        axes: np.ndarray,
        vectors: np.ndarray,
        labels: np.ndarray,
        copies: np.ndarray,
    ):
        self.settings = settings
        self.vectors = _Vectors.of(vectors)
        self.labels = labels
        self.copies = copies
        self.reach = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))
        unit_vectors = self.vectors.units

        @cache
        def summarize_span(span: range) -> tuple[int, int, _Extent]:
            rows = slice(span.start, span.stop)
            return (
                labels[rows].min(),
                labels[rows].max(),
                _Extent.of(unit_vectors[rows], axes),
            )

        self._summary = summarize_span

    def join(self, a: range, b: range) -> None:
        """Recursively join interval ``a`` with ``b``, which must be the same interval or a later one."""
        (a_min_label, a_max_label, a_extent), (b_min_label, b_max_label, b_extent) = (
            self._summary(a),
            self._summary(b),
        )
        if (
            a_max_label < b_min_label
            or b_max_label < a_min_label
            or a_extent.least_distance(b_extent) > self.settings.epsilon
        ):
            return
        rows = slice(a.start, a.stop)
        columns = slice(b.start, b.stop)
        if (
            a_min_label == a_max_label == b_min_label == b_max_label
            and a_extent.greatest_distance(b_extent) < self.settings.sure_within
        ):
            self._link_all(rows, columns)
        elif max(len(a), len(b)) <= LEAF_SIZE:
            self.compare(rows, columns)
        else:
            for a_half, b_half in product(_split_span(a), _split_span(b)):
                if a_half.start <= b_half.start:
                    self.join(a_half, b_half)

    def compare(self, rows: slice, columns: slice) -> None:
        scaled, norms, _ = self.vectors
        cosines = (
            scaled[rows] @ scaled[columns].T / np.outer(norms[rows], norms[columns])
        )
        linked = cosines >= self.settings.min_cosine
        if rows == columns:
            linked = np.triu(linked, 1)
            self.reach[rows] += self.copies[rows]
        if linked.any():
            linked &= self.labels[rows, None] == self.labels[columns]
            self.reach[rows] += linked @ self.copies[columns]
            self.reach[columns] += self.copies[rows] @ linked
            left, right = np.nonzero(linked)
            union_components(self.roots, rows.start + left, columns.start + right)

    def _link_all(self, rows: slice, columns: slice) -> None:
        self.reach[rows] += self.copies[columns].sum()
        if rows != columns:
            self.reach[columns] += self.copies[rows].sum()
        members = np.r_[rows, columns]
        union_components(self.roots, members, np.full_like(members, rows.start))
