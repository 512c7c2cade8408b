"""Connected components by iterative graph contraction.

Each task contracts a bounded batch of edges. When a node appears in several batches, edges are added
between its roots, and these form the smaller graph for the next iteration. Roots are chosen by a hash
that is reseeded each iteration, so a long chain shrinks by a roughly constant factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_set

from fundtrail.llm.arrays import splitmix64
from fundtrail.operators.joins import Lookup
from fundtrail.sources.scratch import materialize

LINKS_PER_TASK = 1 << 20


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each edge's endpoints in place. ``roots`` maps each index to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the ``root`` that identifies its component, given edges ``(a, b)`` of 64-bit integers.

    A high-degree node produces only one row per batch, regardless of its degree.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        num_tasks = edges.count() // edges_per_task + 1
        contract = partial(_contract_edges, step=len(mappings), limit=edges_per_task)
        star_edges = edges.coalesce(num_tasks).mapInArrow(
            contract, "node bigint, root bigint"
        )
        nodes = materialize(
            star_edges.groupBy("node").agg(
                array_sort(collect_set("root")).alias("roots")
            )
        )
        mappings.append(nodes.selectExpr("node", "roots[0] AS root"))
        edges = nodes.filter("size(roots) > 1").selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        joined = Lookup(resolved, ["node"]).attach(
            mapping, "node", on=["root"], prefix="final_"
        )
        resolved = materialize(
            joined.selectExpr("node", "coalesce(final_root, root) AS root")
        )
    return resolved


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(
                np.stack(
                    [column.to_numpy() for column in batch.slice(start, limit).columns]
                )
            )
            num_edges += buffer[-1].shape[1]
            if num_edges >= limit:
                yield _build_star_edges(np.concatenate(buffer, axis=1), step)
                buffer, num_edges = [], 0
    if buffer:
        yield _build_star_edges(np.concatenate(buffer, axis=1), step)


def _build_star_edges(edges: np.ndarray, step: int) -> pa.RecordBatch:
    _, first_idx, inverse = np.unique(
        splitmix64(splitmix64(edges) + step), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_idx]
    roots = np.arange(len(first_idx))
    union_components(roots, *inverse.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
