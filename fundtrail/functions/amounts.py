"""SQL expressions for amounts, currencies and the self-transfer flag."""

from __future__ import annotations

from fundtrail.functions import literals
from fundtrail.settings import TransferRules

# 1-based position of each digit in the formatted amount; -1 is the last character.
DIGIT_POSITIONS = {"first": 1, "second": 2, "third": 3, "last": -1}

SELF_FLAG = "int(is_self_txn <=> 'Y')"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "concat('0.0', repeat('#', 339))"
# At or above this value, Java prints some doubles with extra digits, e.g. 1e23 as 9.999999999999999E22.
_INEXACT_CAST_THRESHOLD = literals.double(2**53)


def is_finite(value: str) -> str:
    """Check that the value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def is_valid_amount(amount: str) -> str:
    return f"({amount} >= 0 AND {amount} < double('Infinity'))"


def _format_scientific(amount: str) -> str:
    """Format the amount in zero-padded scientific notation, with the fewest significant digits that round-trip."""
    sci_15, sci_16, sci_17 = (
        f"format_string('%.{decimals}e', {amount})" for decimals in (14, 15, 16)
    )
    return f"CASE {amount} WHEN double({sci_15}) THEN {sci_15} WHEN double({sci_16}) THEN {sci_16} ELSE {sci_17} END"


def format_amount(amount: str) -> str:
    """Format the amount as a plain decimal such as 1234.0 or 47.5; null if it is not finite.

    Casting is several times faster than ``format_number``, but uses scientific notation outside [1e-3, 1e7).
    """
    width = f"int(substring_index({_format_scientific(amount)}, 'e', -1)) + if({amount} < 0, 2, 1)"
    expanded = f"concat(rpad(regexp_replace({_format_scientific(amount)}, '[.]|e.*', ''), {width}, '0'), '.0')"
    return f"""CASE WHEN abs({amount}) >= 1e-3 AND abs({amount}) < 1e7 THEN string({amount})
                    WHEN abs({amount}) < {_INEXACT_CAST_THRESHOLD} THEN format_number({amount}, {_PLAIN_DECIMAL_FORMAT})
                    WHEN {is_finite(amount)} THEN {expanded} END"""


def digit_at(text: str, position: int) -> str:
    """Extract the digit at ``position`` of a formatted amount; null for the decimal point or minus sign."""
    return f"(nullif(instr('0123456789', substr({text}, {position}, 1)), 0) - 1)"


def digit_columns(text: str) -> list[str]:
    """Build the ``first_digit`` to ``last_digit`` column expressions for a formatted amount."""
    return [
        f"{digit_at(text, position)} AS {name}_digit"
        for name, position in DIGIT_POSITIONS.items()
    ]


def leading_digit(amount: str) -> str:
    """Extract the leading digit of a valid amount; 0 for amounts below 1."""
    text = f"if({amount} < {_INEXACT_CAST_THRESHOLD}, string({amount}), {_format_scientific(amount)})"
    return f"if({amount} < 1, 0, ascii({text}) - ascii('0'))"


def is_round(amount: str, rules: TransferRules) -> str:
    return f"({amount} % {rules.round_unit} = 0)"


def is_large(amount: str, rules: TransferRules) -> str:
    return f"({amount} > {rules.large_amount})"


def is_foreign(rules: TransferRules) -> str:
    """Check that the currency is not an exact match for the home currency. Null counts as foreign."""
    return f"(currency_type IS DISTINCT FROM {literals.string(rules.home_currency)})"


def round_to_cents(amount: str) -> str:
    """Round half up to two decimal places, using doubles because ``floor`` saturates at 2**63."""
    scaled = f"({amount} * 100 + 0.5D)"
    return f"if({scaled} < 1e18, double(floor({scaled})), {scaled}) / 100"
