"""Gradient-boosted trees as a node table, for scoring, auditing and explaining predictions without MLlib.

``node_no`` 1 is a tree's root, and split node ``n`` has children ``2n`` and ``2n + 1``. An account goes to
``2n`` if its feature ``input_no`` is at most ``threshold``, or is missing (NaN) and ``missing_left`` is true. Its
log-odds are the sum of ``leaf_value`` over the leaves it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from fundtrail.functions import literals
from fundtrail.operators.blocks import to_list_array, to_matrix
from fundtrail.operators.grouping import aggregate
from fundtrail.sources import scratch
from fundtrail.sources.schemas import to_ddl

NODE_FIELDS = {
    "tree_no": "int",
    "node_no": "int",
    "input_no": "int",
    "threshold": "double",
    "missing_left": "boolean",
    "leaf_value": "double",
}

_MISSING_SENTINEL = "1e300D"
# Number of (account, tree) pairs that a task traverses at a time.
_PATHS_PER_BATCH = 1 << 17


def find_inputs_with_missing(df: DataFrame) -> list[int]:
    """Return the indices of ``inputs`` that are NaN in at least one row."""
    missing = df.selectExpr("posexplode(inputs) AS (place, value)").filter(
        "isnan(value)"
    )
    return sorted(row.place for row in missing.select("place").distinct().collect())


def encode_missing_values(df: DataFrame, gappy: Sequence[int]) -> DataFrame:
    """Encode NaNs so that trees without missing value support can learn how to route them (Twala et al., 2008).

    NaNs are replaced with a low sentinel, and the features at the ``gappy`` indices are appended again with a
    high sentinel. By choosing between the two copies, each split picks the better direction for missing values.
    """
    low_filled = f"transform(inputs, value -> nanvl(value, -{_MISSING_SENTINEL}))"
    high_filled = f"transform({literals.int_array(gappy)}, place -> nanvl(inputs[place], {_MISSING_SENTINEL}))"
    return df.withColumn("inputs", expr(f"concat({low_filled}, {high_filled})"))


def extract_node_table(
    spark: SparkSession, model: GBTClassificationModel, gappy: Sequence[int] = ()
) -> DataFrame:
    """Build the node table from a fitted model's saved files. For ``gappy``, see ``encode_missing_values``."""
    # MLlib's margin is half the log-odds.
    renumber = partial(
        _renumber_nodes,
        2 * np.array(model.treeWeights),
        model.numFeatures - len(gappy),
        list(gappy),
    )
    with scratch.temporary_folder(spark) as folder:
        model.save(f"{folder}/model")
        saved_nodes = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        return scratch.materialize(
            saved_nodes.groupBy("treeID").applyInArrow(
                lambda tree: renumber(tree), to_ddl(NODE_FIELDS)
            )
        )


def _renumber_nodes(
    weights: np.ndarray, width: int, gappy: list[int], tree: pa.Table
) -> pa.Table:
    """Convert one MLlib tree to node table rows. Relies on MLlib numbering parents before their children."""
    node_no_by_id, nodes = {0: 1}, []
    for node in tree.sort_by("id").to_pylist():
        tree_id = node["treeID"]
        node_no = node_no_by_id[node["id"]]
        feature = node["split"]["featureIndex"]
        if node["leftChild"] < 0:
            nodes.append(
                (
                    tree_id + 1,
                    node_no,
                    None,
                    None,
                    None,
                    weights[tree_id] * node["prediction"],
                )
            )
        else:
            node_no_by_id |= {
                node["leftChild"]: 2 * node_no,
                node["rightChild"]: 2 * node_no + 1,
            }
            (threshold,), missing_left = (
                node["split"]["leftCategoriesOrThreshold"],
                feature < width,
            )
            nodes.append(
                (
                    tree_id + 1,
                    node_no,
                    feature if missing_left else gappy[feature - width],
                    threshold,
                    missing_left,
                    None,
                )
            )
    arrow_types = [pa.int32()] * 3 + [pa.float64(), pa.bool_(), pa.float64()]
    return pa.table(
        list(map(pa.array, zip(*nodes), arrow_types)), names=list(NODE_FIELDS)
    )


class _TreeArrays(NamedTuple):
    """A node table as arrays, sorted by tree and node. A leaf's ``input_no`` is -1."""

    tree_no: np.ndarray
    node_no: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    left: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame) -> _TreeArrays:
        """Collect a node table into arrays.

        A split node's ``value`` is the mean of its leaves weighted by ``n_accounts``, or 0 if that column is absent.
        """
        table = nodes.fillna(
            {"input_no": -1, "missing_left": False, "leaf_value": 0.0}
        ).toArrow()
        table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_no, node_no, input_no, threshold, missing_left, value = (
            table[name].to_numpy().copy() for name in NODE_FIELDS
        )
        keys = tree_no.astype(np.int64) << 32 | node_no
        left = np.searchsorted(keys, keys + node_no)
        depth = np.frexp(node_no)[1]
        if "n_accounts" in nodes.columns:
            n_accounts = np.array(table["n_accounts"])
            for level in range(depth.max(), 0, -1):
                splits = np.flatnonzero((depth == level) & (input_no >= 0))
                children = left[splits, None] + [0, 1]
                value[splits] = (value[children] * n_accounts[children]).sum(
                    axis=1
                ) / n_accounts[splits].clip(min=1)
        return cls(
            tree_no,
            node_no,
            input_no,
            threshold,
            missing_left,
            value,
            left,
            np.flatnonzero(node_no == 1),
        )

    def steps(
        self, inputs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse every tree for every row, yielding the row, split node and chosen child indices at each level."""
        batch_size = max(_PATHS_PER_BATCH // len(self.roots), 1)
        for start in range(0, len(inputs), batch_size):
            rows = np.arange(start, min(start + batch_size, len(inputs)))
            row = rows.repeat(len(self.roots))
            node = np.tile(self.roots, len(rows))
            while (is_split := self.input_no[node] >= 0).any():
                row, split = row[is_split], node[is_split]
                value = inputs[row, self.input_no[split]]
                goes_left = (value <= self.threshold[split]) | np.isnan(
                    value
                ) & self.missing_left[split]
                node = self.left[split] + ~goes_left
                yield row, split, node

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        contribs = np.zeros(inputs.size)
        for row, split, child in self.steps(inputs):
            np.add.at(
                contribs,
                row * inputs.shape[1] + self.input_no[split],
                self.value[child] - self.value[split],
            )
        return contribs.reshape(inputs.shape)


class Forest:
    """Applies a node table to DataFrames with ``width`` features in ``inputs``.

    The table is broadcast, as the fitted model would be; its size is bounded by the number and depth of the trees.
    """

    def __init__(self, nodes: DataFrame, width: int):
        trees = _TreeArrays.of(nodes)
        self.nodes = nodes
        self.width = width
        self._trees = nodes.sparkSession.sparkContext.broadcast(tuple(trees))
        self.base_value = float(trees.value[trees.roots].sum())

    def counted(self, accounts: DataFrame) -> DataFrame:
        """Return the node table with ``n_accounts``, the number of ``accounts`` that reach each node."""
        broadcast_trees, width = self._trees, self.width

        def count_node_visits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = _TreeArrays(*broadcast_trees.value)
            visit_counts = np.zeros(len(trees.node_no), np.int64)
            for batch in batches:
                visit_counts[trees.roots] += len(batch)
                for _, _, child in trees.steps(to_matrix(batch["inputs"], width)):
                    np.add.at(visit_counts, child, 1)
            visited = np.flatnonzero(visit_counts)
            yield pa.record_batch(
                {
                    "tree_no": trees.tree_no[visited],
                    "node_no": trees.node_no[visited],
                    "n": visit_counts[visited],
                }
            )

        partial_counts = accounts.select("inputs").mapInArrow(
            count_node_visits, "tree_no int, node_no int, n bigint"
        )
        counts = aggregate(partial_counts, ["tree_no", "node_no"], n="sum(n)")
        return self.nodes.join(counts, ["tree_no", "node_no"], "left").selectExpr(
            *NODE_FIELDS, "coalesce(n, 0) AS n_accounts"
        )

    def log_odds(self) -> Column:
        broadcast_trees, width = self._trees, self.width

        @arrow_udf("double")
        def sum_contributions(inputs: pa.Array) -> pa.Array:
            return pa.array(
                _TreeArrays(*broadcast_trees.value)
                .contributions(to_matrix(inputs, width))
                .sum(axis=1)
            )

        return self.base_value + sum_contributions("inputs")

    def contributions(self) -> Column:
        """Return each feature's contribution relative to ``base_value``, the mean log-odds of the ``counted`` accounts.

        A node's value is the mean leaf value of the accounts that reach it. Each split on an account's
        decision paths attributes the child's value minus its own to the split feature.
        """
        if "n_accounts" not in self.nodes.columns:
            raise ValueError("contributions need nodes that are counted")
        broadcast_trees, width = self._trees, self.width

        @arrow_udf("array<double>")
        def compute_contributions(inputs: pa.Array) -> pa.Array:
            return to_list_array(
                _TreeArrays(*broadcast_trees.value).contributions(
                    to_matrix(inputs, width)
                )
            )

        return compute_contributions("inputs")


def top_contributing_inputs(input_names: Sequence[str], top_n: int) -> Column:
    """Return the names of up to ``top_n`` features with the largest positive ``contributions``. Ties keep input order."""
    names = list(input_names)

    @arrow_udf("array<string>")
    def select_top_features(contributions: pa.Array) -> pa.Array:
        contrib_matrix = to_matrix(contributions, len(names))
        top_idx = np.argsort(-contrib_matrix, axis=1, kind="stable")[:, :top_n]
        is_positive = np.take_along_axis(contrib_matrix, top_idx, axis=1) > 0
        offsets = np.r_[0, is_positive.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(names).take(top_idx[is_positive])
        )

    return select_top_features("contributions")
