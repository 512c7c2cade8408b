"""Row-level transformations of the transfer table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.functions import amounts, clock, validity
from fundtrail.settings import RULES, TransferRules

SIDES = ("send", "recv")


def filter_valid(transfers: DataFrame) -> DataFrame:
    """Return the transfers with both accounts, a date, a valid time and a finite, non-negative amount."""
    return transfers.filter(validity.IS_VALID)


def filter_invalid(transfers: DataFrame) -> DataFrame:
    """Return the invalid transfers, with the first failed validation check as ``reason``."""
    return transfers.selectExpr("*", f"{validity.INVALID_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a send leg and a receive leg, with ``acct``, ``counterparty`` and ``side`` columns."""
    other_columns = [
        name for name in transfers.columns if name not in ("from_acct", "to_acct")
    ]
    return transfers.selectExpr(
        "*", "explode(array('send', 'recv')) AS side"
    ).selectExpr(
        "if(side = 'send', from_acct, to_acct) AS acct",
        "if(side = 'send', to_acct, from_acct) AS counterparty",
        "side",
        *other_columns,
    )


def get_active_accounts(transfers: DataFrame) -> DataFrame:
    """Return the distinct accounts that send or receive a transfer."""
    return transfers.selectExpr("explode(array(from_acct, to_acct)) AS acct").distinct()


def enrich(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Derive each transfer's date and time fields, log amount and flags; values are null where an input is invalid."""
    cleaned = transfers.selectExpr(
        "* EXCEPT (txn_time, txn_amt)",
        f"if({clock.IS_VALID_TIME}, txn_time, NULL) AS txn_time",
        f"if({amounts.is_valid_amount('txn_amt')}, txn_amt, NULL) AS txn_amt",
    )
    return cleaned.selectExpr(
        "txn_id",
        f"{clock.calendar_day(rules)} AS txn_day",
        f"{clock.timestamp(clock.TXN_SECONDS, rules)} AS txn_ts",
        f"{clock.weekday(rules)} AS weekday",
        f"{clock.HOUR} AS txn_hour",
        f"{clock.MINUTE} AS txn_minute",
        f"{clock.is_night(clock.HOUR, rules)} AS is_night",
        "log1p(txn_amt) AS log_amt",
        f"{amounts.is_round('txn_amt', rules)} AS is_round",
        f"{amounts.is_large('txn_amt', rules)} AS is_large",
        f"{amounts.is_foreign(rules)} AS is_foreign",
        f"{amounts.SELF_FLAG} AS self_flag",
    )


def extract_amount_digits(transfers: DataFrame) -> DataFrame:
    """Format each transfer's amount and extract its first, second, third and last digits."""
    formatted = transfers.selectExpr(
        "txn_id", f"{amounts.format_amount('txn_amt')} AS amount_text"
    )
    return formatted.selectExpr("*", *amounts.digit_columns("amount_text"))


def with_derived_columns(
    transfers: DataFrame, rules: TransferRules = RULES
) -> DataFrame:
    """Add all columns needed for account statistics to valid transfers. Spark prunes those a job does not use."""
    return with_amount_columns(with_flags(transfers, rules), rules)


def with_flags(transfers: DataFrame, rules: TransferRules = RULES) -> DataFrame:
    """Add the derived columns that do not depend on the amount."""
    return transfers.selectExpr("*", f"{clock.HOUR} AS txn_hour").selectExpr(
        "*",
        f"{clock.is_night('txn_hour', rules)} AS is_night",
        f"{clock.is_large_night('txn_hour', rules)} AS in_late_hours",
        f"{amounts.is_foreign(rules)} AS is_foreign",
        f"{amounts.SELF_FLAG} AS self_flag",
    )


def with_amount_columns(
    transfers: DataFrame, rules: TransferRules = RULES
) -> DataFrame:
    """Add the columns derived from ``txn_amt``. Requires the columns added by ``with_flags``."""
    return transfers.selectExpr(
        "*", f"{amounts.format_amount('abs(txn_amt)')} AS amount_text"
    ).selectExpr(
        "*",
        *amounts.digit_columns("amount_text"),
        "log1p(txn_amt) AS log_amt",
        f"{amounts.is_round('txn_amt', rules)} AS is_round",
        f"{amounts.is_large('txn_amt', rules)} AS is_large",
        f"{amounts.is_large('txn_amt', rules)} AND in_late_hours AS is_large_night",
    )
