"""Sketch-based aggregations over valid transfers, using bounded memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundtrail.functions import literals
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.transfers import SIDES, explode_legs

# 2**14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
_LG_CONFIG_K = 14


def _distinct_sketch_expr(account_column: str) -> str:
    """Build a HyperLogLog aggregate expression. Ids are hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(xxhash64({account_column}), {_LG_CONFIG_K})"


def estimate_distinct_counterparties(transfers: DataFrame) -> DataFrame:
    """Compute exact transfer counts and approximate distinct counterparty counts for both sides of each account."""
    side_filters = {side: f"FILTER (WHERE side = '{side}')" for side in SIDES}
    sketch_expr = _distinct_sketch_expr("counterparty")
    return aggregate(
        explode_legs(transfers),
        ["acct"],
        **{
            f"{side}_count": f"count(*) {clause}"
            for side, clause in side_filters.items()
        },
        **{
            f"{side}_distinct": f"hll_sketch_estimate({sketch_expr} {clause})"
            for side, clause in side_filters.items()
        },
    )


def estimate_amount_quantiles(
    transfers: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    accuracy: int = 10000,
) -> DataFrame:
    """Estimate amount percentiles per currency, with a relative rank error of at most 1 / ``accuracy``."""
    fractions = ", ".join(
        literals.double(percentile / 100) for percentile in percentiles
    )
    quantiles_expr = f"percentile_approx(txn_amt, array({fractions}), {accuracy})"
    return (
        aggregate(
            transfers, ["currency_type"], n_transfers="count(*)", amounts=quantiles_expr
        )
        .selectExpr("*", "posexplode(amounts) AS (place, amount)")
        .selectExpr(
            "currency_type",
            f"int({literals.int_array(percentiles)}[place]) AS pct",
            "n_transfers",
            "amount",
        )
    )


def find_hub_accounts(transfers: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the accounts that send or receive at least ``min_share`` of all transfers.

    A frequent-items sketch returns a few hundred candidates that include every hub. Only those
    are counted individually, which avoids shuffling per-account counts for the rest.
    """
    hashes = transfers.selectExpr(
        "xxhash64(from_acct) AS payer", "xxhash64(to_acct) AS payee"
    )
    payers, payees = hashes.freqItems(["payer", "payee"], min_share / 2).first()
    is_candidate = f"xxhash64(acct) IN ({', '.join(f'{value}L' for value in {*payers, *payees}) or 'NULL'})"
    candidates = explode_legs(transfers).selectExpr(
        "side AS direction", f"if({is_candidate}, acct, NULL) AS acct"
    )
    return (
        aggregate(candidates, ["direction", "acct"], estimated_count="count(*)")
        .selectExpr(
            "*",
            "estimated_count / sum(estimated_count) OVER (PARTITION BY direction) AS share",
        )
        .filter(f"acct IS NOT NULL AND share >= {literals.double(min_share)}")
        .drop("share")
    )


def estimate_active_accounts(
    transfers: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct active accounts in rolling calendar-day windows ending on each day.

    Transfers are aggregated once into daily sketches, which are then merged for each window.
    """
    daily_sketches = aggregate(
        explode_legs(transfers),
        ["txn_date"],
        n_transfers="count_if(side = 'send')",
        sketch=_distinct_sketch_expr("acct"),
    )
    lagged_sketches = daily_sketches.selectExpr(
        "*", f"explode(sequence(0L, {max(window_days) - 1}L)) AS age"
    )
    estimate_exprs = {
        f"active_{n}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {n}))"
        for n in window_days
    }
    return (
        aggregate(
            lagged_sketches,
            ["txn_date + age AS last_day"],
            n_transfers="max(n_transfers) FILTER (WHERE age = 0)",
            **estimate_exprs,
        )
        .filter("n_transfers IS NOT NULL")
        .selectExpr("int(last_day) AS txn_date", "n_transfers", *estimate_exprs)
    )
