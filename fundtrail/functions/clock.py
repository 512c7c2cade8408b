"""Date and time expressions over ``txn_date`` and ``txn_time``. All are timezone-naive."""

from __future__ import annotations

from fundtrail.functions import literals
from fundtrail.settings import TransferRules

# A 24-hour H:M:S time with one or two ASCII digits in each part.
TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

IS_VALID_TIME = f"txn_time RLIKE {literals.string(TIME_PATTERN)}"
HOUR = "try_cast(substring_index(txn_time, ':', 1) AS INT)"
MINUTE = "try_cast(substring_index(substring_index(txn_time, ':', 2), ':', -1) AS INT)"
SECOND = "try_cast(substring_index(txn_time, ':', -1) AS INT)"

# Seconds since the origin date, used as the sort key for transfers.
TXN_SECONDS = f"(txn_date * 86400L + {HOUR} * 3600 + {MINUTE} * 60 + {SECOND})"

# Day, hour and minute encoded as one integer (<day>HHMM), used as the graph network's time input.
TIME_KEY = f"(txn_date * 10000L + {HOUR} * 100 + {MINUTE})"

WEEK = "floor(txn_date / 7)"


def origin(rules: TransferRules) -> str:
    return f"DATE '{rules.origin.isoformat()}'"


def calendar_day(rules: TransferRules) -> str:
    return f"date_add({origin(rules)}, txn_date)"


def weekday(rules: TransferRules) -> str:
    """Return the day of the week, where Monday is 0."""
    return f"int(pmod(bigint(txn_date) + {rules.origin.weekday()}, 7))"


def timestamp(offset_seconds: str, rules: TransferRules) -> str:
    return f"timestampadd(SECOND, {offset_seconds}, TIMESTAMP_NTZ '{rules.origin.isoformat()} 00:00:00')"


def is_night(hour: str, rules: TransferRules) -> str:
    return _in_hour_range(hour, rules.night_start, rules.night_end)


def is_large_night(hour: str, rules: TransferRules) -> str:
    """Check that the hour is in the night window for large transfers, which starts earlier."""
    return _in_hour_range(hour, rules.large_night_start, rules.night_end)


def _in_hour_range(hour: str, start: int, end: int) -> str:
    """Check that the hour is in ``[start, end)``. The range may wrap around midnight."""
    return f"(pmod({hour} - {start}, 24) < {(end - start) % 24})"


def period_end(days: int) -> str:
    """Round ``txn_date`` up to a multiple of ``days``."""
    return f"int(ceil(txn_date / {days}) * {days})"
