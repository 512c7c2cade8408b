"""Conversion to the home currency at the first closing rate on or after the transfer date.

The as-of lookup is resolved on the rate table alone, by expanding each closing rate to the days
it applies to. Transfers then need only an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.functions import amounts, clock, literals
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import CALENDAR_TABLE_BYTES, Lookup
from fundtrail.settings import RULES, TransferRules
from fundtrail.sources.scratch import checkpoint

RATE_KEYS = ["currency_type", "txn_date"]


def daily_rates(rates: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Return one row per foreign currency and day that has a rate, with the closing dates used.

    A bridged currency uses a cross rate, the product of two independently resolved legs: its
    close in the bridge currency, and the bridge currency's close in the home currency.
    """
    home = literals.string(rules.home_currency)
    bridge = literals.string(rules.bridge_currency)
    bridged = f"CAST(array({', '.join(map(literals.string, rules.bridged_currencies))}) AS ARRAY<STRING>)"
    applicable_currencies = f"""CASE
        WHEN array_contains({bridged}, base_ccy) THEN if(quote_ccy = {bridge}, array(base_ccy), NULL)
        WHEN quote_ccy = {home} AND base_ccy = {bridge} THEN array_append({bridged}, base_ccy)
        WHEN quote_ccy = {home} AND base_ccy != {home} THEN array(base_ccy) END"""
    quotes = rates.filter(f"rate > 0 AND {amounts.is_finite('rate')}").selectExpr(
        f"explode({applicable_currencies}) AS currency_type",
        f"quote_ccy = {home} AS is_home_leg",
        f"datediff(rate_date, {clock.origin(rules)}) AS close_day",
        "rate_date",
        "rate",
    )
    # Closes per currency are bounded by the number of days, and all three steps below reuse this shuffle.
    closes = aggregate(
        quotes.repartition("currency_type"),
        ["currency_type", "is_home_leg", "close_day", "rate_date"],
        rate="max(rate)",
    )
    previous_close = "lag(close_day) OVER (PARTITION BY currency_type, is_home_leg ORDER BY close_day)"
    daily_legs = closes.selectExpr(
        "*",
        f"greatest({previous_close}, close_day - {rules.rate_lookahead_days}) + 1 AS first_day",
    ).selectExpr("*", "explode(sequence(first_day, close_day)) AS txn_date")
    combined = aggregate(
        daily_legs,
        RATE_KEYS,
        rate="max(rate) FILTER (WHERE is_home_leg) * coalesce(max(rate) FILTER (WHERE NOT is_home_leg), 1D)",
        rate_date="max(rate_date) FILTER (WHERE is_home_leg)",
        usd_leg_date="max(rate_date) FILTER (WHERE NOT is_home_leg)",
        n_legs="count(*)",
    )
    return combined.filter(
        f"n_legs = if(array_contains({bridged}, currency_type), 2, 1)"
    ).drop("n_legs")


def get_transfer_rates(
    transfers: DataFrame, rates: DataFrame, rules: TransferRules = RULES
) -> DataFrame:
    """Return the rate for each foreign currency and day in ``transfers``, or null if unavailable."""
    foreign_transfers = transfers.filter(
        f"currency_type != {literals.string(rules.home_currency)}"
    )
    return (
        foreign_transfers.select(*RATE_KEYS)
        .distinct()
        .join(daily_rates(rates, rules), RATE_KEYS, "left")
    )


def build_rate_lookup(rates: DataFrame, rules: TransferRules = RULES) -> Lookup:
    """Build a daily rate lookup, checkpointed so size estimation and joins do not recompute it."""
    return Lookup(
        checkpoint(daily_rates(rates, rules).select(*RATE_KEYS, "rate")),
        RATE_KEYS,
        CALENDAR_TABLE_BYTES,
    )


def with_converted_amount(
    transfers: DataFrame, rate_lookup: Lookup, rules: TransferRules = RULES
) -> DataFrame:
    """Add ``rate`` and ``amt_twd``, the home currency amount rounded to cents. Both are null without a rate."""
    is_foreign = amounts.is_foreign(rules)
    return rate_lookup.attach(transfers, "txn_id").selectExpr(
        *transfers.columns,
        f"if({is_foreign}, rate, 1D) AS rate",
        f"if({is_foreign}, {amounts.round_to_cents('txn_amt * rate')}, txn_amt) AS amt_twd",
    )


def convert_to_home_currency(
    transfers: DataFrame, rates: DataFrame, rules: TransferRules = RULES
) -> DataFrame:
    """Convert ``txn_amt`` to the home currency. ``currency_type`` is preserved to identify foreign transfers."""
    converted = with_converted_amount(transfers, build_rate_lookup(rates, rules), rules)
    return converted.drop("txn_amt", "rate").withColumnRenamed("amt_twd", "txn_amt")


def daily_volume(converted: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Compute totals per day and currency, before and after conversion."""
    return aggregate(
        converted,
        ["txn_date", "currency_type"],
        n_transfers="count(*)",
        n_unpriced="count_if(amt_twd IS NULL)",
        amt_sum="sum(txn_amt)",
        twd_sum="coalesce(sum(amt_twd), 0D)",
        n_large=f"count_if({amounts.is_large('amt_twd', rules)})",
    )
