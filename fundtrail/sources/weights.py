"""Model weight storage: one row per affine layer, with shapes determined by the graph settings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundtrail.functions import literals
from fundtrail.models.layers import Weights, layer_shapes
from fundtrail.settings import GRAPH, GraphSettings
from fundtrail.sources.schemas import TABLES, SchemaError, to_ddl
from fundtrail.sources.tables import read_table


def read_weights(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[str],
    graph: GraphSettings = GRAPH,
) -> Weights:
    """Load the named layers. Only rows with the expected shape are collected, which bounds their size."""
    shapes = {name: layer_shapes(graph)[name] for name in layers}
    shape_predicate = " OR ".join(
        f"(layer = {literals.string(name)} AND n_out = {n_out} AND n_in = {n_in}"
        f" AND size(weights) = {n_out * n_in} AND size(bias) = {n_out})"
        for name, (n_out, n_in) in shapes.items()
    )
    table = (
        read_table(spark, data_dir, "model_weights").filter(shape_predicate).toArrow()
    )
    weights = {
        name: (np.array(matrix.values).reshape(shapes[name]), np.array(bias.values))
        for name, matrix, bias in zip(
            table["layer"].to_pylist(), table["weights"], table["bias"]
        )
    }
    for name, (n_out, n_in) in shapes.items():
        if name not in weights or not all(
            np.isfinite(param).all() for param in weights[name]
        ):
            raise SchemaError(
                f"{data_dir}: model_weights has no finite {n_out} x {n_in} layer {name}"
            )
    return weights


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame with the schema that ``read_weights`` expects."""
    table = pa.table(
        {
            "layer": list(weights),
            "n_out": [matrix.shape[0] for matrix, _ in weights.values()],
            "n_in": [matrix.shape[1] for matrix, _ in weights.values()],
            "weights": [matrix.ravel().astype(float) for matrix, _ in weights.values()],
            "bias": [bias.astype(float) for _, bias in weights.values()],
        }
    )
    return spark.createDataFrame(table, to_ddl(TABLES["model_weights"]))
