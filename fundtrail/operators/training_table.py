"""Combine features and embeddings into the input table for the classifiers.

In memory the table is *packed*: ``acct``, a ``features`` array, ``is_alert`` and an ``embedding``
array, with either array null if missing. On disk it is *flat*, with one column per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.functions import literals
from fundtrail.operators.features import FEATURE_SCHEMA
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import Lookup
from fundtrail.settings import GRAPH, GraphSettings
from fundtrail.sources.schemas import Schema
from fundtrail.sources.scratch import checkpoint

_FEATURE_ARRAY_EXPR = (
    f"array({', '.join(f'double({name})' for name in FEATURE_SCHEMA)})"
)
FEATURE_NAME_EXPR = (
    f"array({', '.join(map(literals.string, FEATURE_SCHEMA))})[place] AS feature"
)


def embedding_column_names(graph: GraphSettings = GRAPH) -> list[str]:
    return [f"emb_{index}" for index in range(graph.memory_dim)]


def input_names(graph: GraphSettings = GRAPH) -> list[str]:
    """Return the model input column names in order, excluding the id and label columns."""
    return [*FEATURE_SCHEMA, *embedding_column_names(graph)]


def embedding_column_exprs(graph: GraphSettings = GRAPH) -> list[str]:
    return [
        f"embedding[{index}] AS {name}"
        for index, name in enumerate(embedding_column_names(graph))
    ]


def embedding_array_expr(graph: GraphSettings = GRAPH) -> str:
    return f"if(emb_0 IS NULL, NULL, array({', '.join(embedding_column_names(graph))})) AS embedding"


def flat_schema(graph: GraphSettings = GRAPH) -> Schema:
    return {
        "acct": "string",
        **FEATURE_SCHEMA,
        "is_alert": "boolean",
        **dict.fromkeys(embedding_column_names(graph), "double"),
    }


def pack_features(features: DataFrame) -> DataFrame:
    """Pack the feature columns into one array column, keeping the other columns."""
    other_columns = [
        name
        for name in features.columns
        if name != "acct" and name not in FEATURE_SCHEMA
    ]
    return features.selectExpr(
        "acct", f"{_FEATURE_ARRAY_EXPR} AS features", *other_columns
    )


def merge_embeddings(
    features: DataFrame, embeddings: DataFrame, how: str = "full"
) -> DataFrame:
    """Join features and embeddings into the packed table, using a full outer join by default."""
    merged = pack_features(features).join(
        embeddings.select("acct", "embedding"), "acct", how
    )
    # Cast to double after the join so single-precision embeddings stay small during the shuffle.
    return merged.withColumn("embedding", merged["embedding"].cast("array<double>"))


def flatten(packed: DataFrame, graph: GraphSettings = GRAPH) -> DataFrame:
    feature_exprs = (
        f"CAST(features[{index}] AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(FEATURE_SCHEMA.items())
    )
    return packed.selectExpr(
        "acct", *feature_exprs, "is_alert", *embedding_column_exprs(graph)
    )


def pack_flat_table(flat: DataFrame, graph: GraphSettings = GRAPH) -> DataFrame:
    features_expr = f"if(send_count IS NULL, NULL, {_FEATURE_ARRAY_EXPR}) AS features"
    return flat.selectExpr(
        "acct", features_expr, "is_alert", embedding_array_expr(graph)
    )


def assemble_inputs(
    packed: DataFrame, graph: GraphSettings = GRAPH, missing: str = "0D"
) -> DataFrame:
    """Concatenate both arrays into ``inputs``, filling null arrays with ``missing``, and count the imputed values."""
    default_features, default_embedding = (
        f"array_repeat({missing}, {size})"
        for size in (len(FEATURE_SCHEMA), graph.memory_dim)
    )
    return packed.selectExpr(
        "* EXCEPT (features, embedding)",
        f"concat(coalesce(features, {default_features}), coalesce(embedding, {default_embedding})) AS inputs",
        f"if(features IS NULL, {len(FEATURE_SCHEMA)}, 0) + if(embedding IS NULL, {graph.memory_dim}, 0) AS n_filled",
    )


def align(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the account columns onto each request, leaving them null for unknown accounts."""
    requested_accounts = checkpoint(
        accounts.join(requests.select("acct").distinct(), "acct")
    )
    aligned = Lookup(requested_accounts, ["acct"]).attach(
        requests.select("request_pos", "acct"), "request_pos"
    )
    return aligned.select("request_pos", *accounts.columns)


def find_missing_inputs(aligned: DataFrame, graph: GraphSettings = GRAPH) -> DataFrame:
    """Return the aligned requests whose ``features`` or ``embedding`` is null, with counts of the missing inputs."""
    return aligned.filter("features IS NULL OR embedding IS NULL").selectExpr(
        "request_pos",
        "acct",
        f"if(features IS NULL, {len(FEATURE_SCHEMA)}, 0) AS missing_features",
        f"if(embedding IS NULL, {graph.memory_dim}, 0) AS missing_embedding",
    )


def find_incomplete_requests(
    requests: DataFrame,
    active_accounts: DataFrame,
    embeddings: DataFrame,
    graph: GraphSettings = GRAPH,
) -> DataFrame:
    """Run ``find_missing_inputs`` on account ids only, without computing features or reading embedding vectors."""
    presence_flags = active_accounts.selectExpr("acct", "true AS features").join(
        embeddings.selectExpr("acct", "true AS embedding"), "acct", "full"
    )
    return find_missing_inputs(align(requests, presence_flags), graph)


def profile_by_class(classified_features: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, minimum and maximum of each packed feature per ``list_class``."""
    profile = aggregate(
        classified_features.selectExpr(
            "list_class", "posexplode_outer(features) AS (place, value)"
        ),
        ["list_class", "place"],
        n_accounts="count(*)",
        mean_value="avg(value)",
        std_value="coalesce(stddev_samp(value), 0D)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return profile.selectExpr(
        "list_class", FEATURE_NAME_EXPR, "* EXCEPT (list_class, place)"
    )


def compare_features(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Report the number and size of changes to each packed feature, over the accounts present in both tables."""
    value_pairs = (
        before.withColumnRenamed("features", "old_features")
        .join(after, "acct")
        .selectExpr(
            "posexplode_outer(arrays_zip(old_features, features)) AS (place, pair)"
        )
        .selectExpr("place", "pair.old_features AS before", "pair.features AS after")
    )
    changes = aggregate(
        value_pairs,
        ["place"],
        n_accounts="count(*)",
        n_changed=f"count_if(abs(after - before) > {literals.double(tolerance)} * (1 + abs(before)))",
        mean_change="avg(after - before)",
        max_abs_change="max(abs(after - before))",
    )
    return changes.selectExpr(FEATURE_NAME_EXPR, "* EXCEPT (place)")
