"""Reports on transfer counterparties, timing and amounts. All expect valid transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.functions import amounts, clock, literals
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import Lookup, distinct_flagged_accounts
from fundtrail.operators.transfers import explode_legs, with_derived_columns
from fundtrail.settings import RULES, TransferRules

DAILY_COUNTS = {
    "n_sent": "count_if(side = 'send')",
    "n_received": "count_if(side = 'recv')",
    "n_night": "count_if(is_night)",
    "n_round": "count_if(is_round)",
    "n_large": "count_if(is_large)",
    "n_foreign": "count_if(is_foreign)",
}

_FIRST_DIGIT = f"{amounts.leading_digit('txn_amt')} AS first_digit"
_DIGIT_COUNTS = (
    f"array({', '.join(f'count_if(first_digit = {digit})' for digit in range(10))})"
)


def account_activity_spans(transfers: DataFrame) -> DataFrame:
    """Return whether each account sends or receives, and its first and last active day."""
    return aggregate(
        explode_legs(transfers),
        ["acct"],
        sends="bool_or(side = 'send')",
        receives="bool_or(side = 'recv')",
        first_day="min(txn_date)",
        last_day="max(txn_date)",
    )


def daily_activity(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Count each account's transfers per day, by direction and by type."""
    return aggregate(
        explode_legs(with_derived_columns(transfers, rules)),
        ["acct", "txn_date"],
        **DAILY_COUNTS,
    )


def counterparty_pairs(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Return one weighted edge per payer-payee pair, with the transfer count in the reverse direction."""
    pairs = aggregate(
        with_derived_columns(transfers, rules),
        ["from_acct", "to_acct"],
        n_transfers="count(*)",
        n_night="count_if(is_night)",
        n_large="count_if(is_large)",
        log_amt_sum="sum(log_amt)",
        first_day="min(txn_date)",
        last_day="max(txn_date)",
    )
    undirected_count = "sum(n_transfers) OVER (PARTITION BY least(from_acct, to_acct), greatest(from_acct, to_acct))"
    return pairs.selectExpr(
        "*",
        f"{undirected_count} - if(from_acct = to_acct, 0, n_transfers) AS n_reverse",
    )


def top_counterparties(transfers: DataFrame) -> DataFrame:
    """Return each account's most frequent payee and payer, breaking ties by the smallest id."""
    pairs = aggregate(transfers, ["from_acct", "to_acct"], n_transfers="count(*)")
    top_expr = (
        "min(struct(-n_transfers AS fewest, counterparty)) FILTER (WHERE side = '{}')"
    )
    return (
        aggregate(
            explode_legs(pairs),
            ["acct"],
            payee=top_expr.format("send"),
            payer=top_expr.format("recv"),
        )
        .selectExpr(
            "acct",
            "payee.counterparty AS top_payee",
            "coalesce(-payee.fewest, 0) AS top_payee_count",
            "payer.counterparty AS top_payer",
            "coalesce(-payer.fewest, 0) AS top_payer_count",
        )
        .selectExpr("*", "top_payee_count + top_payer_count AS acct_count_max")
    )


def first_digit_histogram(transfers: DataFrame) -> DataFrame:
    """Return the count and share of transfers for each observed leading digit."""
    return (
        aggregate(
            transfers.selectExpr(_FIRST_DIGIT),
            [],
            counts=_DIGIT_COUNTS,
            total="count(*)",
        )
        .selectExpr("posexplode(counts) AS (first_digit, n_transfers)", "total")
        .filter("n_transfers > 0")
        .selectExpr("first_digit", "n_transfers", "n_transfers / total AS share")
    )


def first_digit_deviation(transfers: DataFrame) -> DataFrame:
    """Compute each payer's leading-digit chi-square against the overall distribution (collects at most ten rows)."""
    terms = ["0D"]
    for row in first_digit_histogram(transfers).collect():
        expected = f"(n_transfers * {literals.double(row.share)})"
        terms.append(f"pow(counts[{row.first_digit}] - {expected}, 2) / {expected}")
    payer_digits = transfers.selectExpr("from_acct AS acct", _FIRST_DIGIT)
    observed = aggregate(
        payer_digits, ["acct"], n_transfers="count(*)", counts=_DIGIT_COUNTS
    )
    return observed.selectExpr(
        "acct", "n_transfers", f"{' + '.join(terms)} AS chi_square"
    )


def alert_exposure(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the count and share of each account's transfers with alerted counterparties, excluding self-transfers."""
    pairs = aggregate(
        explode_legs(transfers.filter("from_acct != to_acct")),
        ["acct", "counterparty"],
        sent="count_if(side = 'send')",
        received="count_if(side = 'recv')",
    )
    flagged = Lookup(distinct_flagged_accounts(alerts, "alerted"), ["acct"]).attach(
        pairs, "acct", on=["counterparty"]
    )
    return aggregate(
        flagged,
        ["acct"],
        sent_to_alert="sum(if(alerted, sent, 0))",
        recv_from_alert="sum(if(alerted, received, 0))",
        alert_counterparties="count(alerted)",
        alert_share="sum(if(alerted, sent + received, 0)) / sum(sent + received)",
    )


def build_alert_lookup(alerts: DataFrame) -> Lookup:
    """Build a lookup of alerted accounts with an ``alert`` flag and the earliest known ``alert_day``."""
    first_days = aggregate(
        alerts.filter("acct IS NOT NULL"), ["acct"], alert_day="min(alert_day)"
    )
    return Lookup(first_days.selectExpr("*", "true AS alert"), ["acct"])


def large_night_transfers(
    converted: DataFrame, alerts: Lookup, rules: TransferRules = RULES
) -> DataFrame:
    """Return late-night transfers that are large in the home currency, flagging alerted payers and payees."""
    filtered = converted.filter(
        f"{clock.is_large_night(clock.HOUR, rules)} AND {amounts.is_large('amt_twd', rules)}"
    )
    return alerts.attach_to_both_ends(filtered).selectExpr(
        "txn_id",
        "from_acct",
        "to_acct",
        f"{clock.timestamp(clock.TXN_SECONDS, rules)} AS txn_ts",
        "amt_twd",
        f"{amounts.is_round('amt_twd', rules)} AS is_round",
        "from_alert IS NOT NULL AS from_alert",
        "to_alert IS NOT NULL AS to_alert",
    )


def alert_notifications(converted: DataFrame, alerts: Lookup) -> DataFrame:
    """Return one notification per transfer whose payer or payee is alerted."""
    first_alert_day = "least(from_alert_day, to_alert_day)"
    return (
        alerts.attach_to_both_ends(converted)
        .filter("from_alert OR to_alert")
        .selectExpr(
            "txn_id",
            "from_acct",
            "to_acct",
            "CASE WHEN from_alert AND to_alert THEN 'both' WHEN from_alert THEN 'from' ELSE 'to' END AS alerted_side",
            f"{first_alert_day} AS first_alert_day",
            f"(txn_date > {first_alert_day}) IS TRUE AS after_alert",
            "amt_twd",
        )
    )
