"""Validation rules for transfers used by the feature and graph jobs."""

from __future__ import annotations

from fundtrail.functions import amounts, clock

# Maps each quarantine reason to the predicate a valid row must satisfy, in order of precedence.
VALIDATION_RULES = {
    "missing_account": "from_acct IS NOT NULL AND to_acct IS NOT NULL",
    "missing_date": "txn_date IS NOT NULL",
    "bad_time": clock.IS_VALID_TIME,
    "bad_amount": amounts.is_valid_amount("txn_amt"),
}

# A plain conjunction, so that simple predicates are pushed down to the Parquet scan.
IS_VALID = " AND ".join(VALIDATION_RULES.values())

# The reason for the first rule a transfer fails; null if it is valid.
INVALID_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
)
