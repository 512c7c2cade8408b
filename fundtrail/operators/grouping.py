"""Grouping helpers that reduce each group before the shuffle to limit skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the aggregations, each given as ``name="SQL"``."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based row number in ``rank_column`` if given.

    Spark also applies the limit in each map task, so no reducer receives an entire group.
    """
    alias = rank_column or "_rank"
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {alias}",
    )
    return ranked.filter(f"{alias} <= {limit}").drop("_rank")
