"""Cluster near-duplicate vectors within each label into connected components by cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from fundtrail.llm.components import connected_components
from fundtrail.llm.grid_order import GridOrderJoin
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import Lookup
from fundtrail.sources import files
from fundtrail.sources.scratch import materialize

_DIGEST_EXPRS = {
    "digest_a": "xxhash64(label, embedding)",
    "digest_b": "xxhash64(1, label, embedding)",
}
_IS_LINKABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
               AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""


def group_near_duplicate_vectors(
    vectors: DataFrame,
    group_col: str | None = "label",
    join: GridOrderJoin = GridOrderJoin(),
) -> DataFrame:
    """Return each row's ``vec_id``, match count ``n_links``, ``component_id`` (the component's min id) and ``kept``.

    Two rows match if they have the same non-null ``group_col`` and their embeddings have a cosine similarity
    of at least ``join.min_cosine``, in double precision. No match is missed. Exact duplicates are collapsed
    before the join, so they generate no extra pairs.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match. Shorter
    vectors are zero-padded. Duplicate rows match each other and are all returned. ``component_id`` is null
    only if every id in the component is null. Empty input gives empty output. Other columns are ignored.
    """
    label = col(group_col) if group_col else lit(0)
    rows = vectors.select(
        col("vec_id").cast("bigint"), label.alias("label"), "embedding"
    )
    rows = rows.withColumns({name: expr(sql) for name, sql in _DIGEST_EXPRS.items()})
    dedup_keys = [*_DIGEST_EXPRS, "label", "embedding"]
    deduped = aggregate(
        rows.filter(_IS_LINKABLE), dedup_keys, copies="count(*)", leader="min(vec_id)"
    )
    deduped = materialize(
        deduped.withColumn("node", monotonically_increasing_id()),
        **files.UNCOMPRESSED_OPTIONS,
    )

    edges = materialize(join.link(deduped))
    match_counts = aggregate(edges, ["node"], n_links="sum(reach) - 1").filter(
        "n_links > 0"
    )
    roots = connected_components(
        edges.filter("node != peer").selectExpr("node AS a", "peer AS b")
    )
    matched = deduped.join(match_counts, "node").join(roots, "node", "left")
    matched = materialize(
        matched.selectExpr(
            *_DIGEST_EXPRS, "n_links", "leader", "coalesce(root, node) AS root"
        )
    )
    component_ids = Lookup(
        materialize(aggregate(matched, ["root"], component_id="min(leader)")), ["root"]
    )
    results = materialize(
        component_ids.attach(matched, "digest_a").select(
            *_DIGEST_EXPRS, "n_links", "component_id"
        )
    )

    # Null out the join key of invalid rows: hashing skips nulls, so their digest could collide with a valid row's.
    keyed = rows.selectExpr(
        "vec_id", f"if({_IS_LINKABLE}, digest_a, NULL) AS digest_a", "digest_b"
    )
    joined = Lookup(results, list(_DIGEST_EXPRS)).attach(keyed, "vec_id")
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
