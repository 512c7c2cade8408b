"""SQL expressions for ratios, losses, confusion counts and confidence thresholds."""

from __future__ import annotations

from fundtrail.functions.literals import double
from fundtrail.settings import SelfTrainingSettings


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# F1 score of the positive class, computed from the ``confusion_counts`` columns.
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def confusion_counts(predicted: str, actual: str) -> dict[str, str]:
    return {
        "tp": f"count_if(({predicted}) AND ({actual}))",
        "fp": f"count_if(({predicted}) AND NOT ({actual}))",
        "fn": f"count_if(NOT ({predicted}) AND ({actual}))",
        "tn": f"count_if(NOT ({predicted}) AND NOT ({actual}))",
    }


def sigmoid(logit: str) -> str:
    return f"1 / (1 + exp(-({logit})))"


def softplus(value: str) -> str:
    """Compute ln(1 + exp(value)) without overflow."""
    return f"(greatest({value}, 0D) + log1p(exp(-abs({value}))))"


def upper_cut(max_score: str, settings: SelfTrainingSettings) -> str:
    """Return the configured threshold if a score exceeds it, else the max score if above the fallback, else 1."""
    threshold = double(settings.upper_cut)
    fallback = double(settings.upper_fallback)
    return f"if({max_score} > least({threshold}, {fallback}), least({max_score}, {threshold}), 1D)"


def lower_cut(min_score: str, settings: SelfTrainingSettings) -> str:
    """Return the configured threshold if a score is below it, else the min score if below the fallback, else 0."""
    threshold = double(settings.lower_cut)
    fallback = double(settings.lower_fallback)
    return f"if({min_score} < greatest({threshold}, {fallback}), greatest({min_score}, {threshold}), 0D)"


def pseudo_label(score: str, settings: SelfTrainingSettings) -> str:
    """Label a score 1 if strictly above the round's upper threshold, 0 if strictly below the lower one, else null.

    A fallback threshold lies at or beyond the round's max or min score, so it selects no rows. The label
    therefore depends only on the configured thresholds and needs no pass over the other scores.
    """
    return f"""CASE WHEN {score} > {double(settings.upper_cut)} THEN 1
                    WHEN {score} < {double(settings.lower_cut)} THEN 0 END"""
