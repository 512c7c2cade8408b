"""Classes, holdout splits and seed labels derived from the alert and safe lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup, with_list_flags
from fundtrail.operators.ordering import number_rows
from fundtrail.settings import SEED
from fundtrail.sources.scratch import checkpoint

# The alert list takes precedence when an account is on both lists.
LIST_CLASS_EXPR = (
    "CASE WHEN is_alert THEN 'alert' WHEN is_safe THEN 'safe' ELSE 'unlisted' END"
)

# An unlisted account is unlabelled, not negative.
SEED_LABEL_EXPR = "CASE list_class WHEN 'alert' THEN 1 WHEN 'safe' THEN 0 END"


def with_list_class(
    accounts: DataFrame, alerts: DataFrame, safe: DataFrame
) -> DataFrame:
    """Add ``list_class``: 'alert', 'safe' or 'unlisted'."""
    return with_list_flags(accounts, is_alert=alerts, is_safe=safe).selectExpr(
        *accounts.columns, f"{LIST_CLASS_EXPR} AS list_class"
    )


def build_seed_set(
    accounts: DataFrame, alerts: DataFrame, safe: DataFrame
) -> DataFrame:
    """Return listed accounts with their initial label and a flag for accounts on both lists."""
    listed = with_list_flags(accounts, is_alert=alerts, is_safe=safe).filter(
        "is_alert OR is_safe"
    )
    return listed.selectExpr(
        *accounts.columns, "int(is_alert) AS label", "is_alert AND is_safe AS on_both"
    )


def _random_key_expr(seed: int) -> str:
    """Return SQL for a uniform pseudorandom sort key per account, independent of storage and partitioning."""
    return f"xxhash64({seed}, acct)"


def assign_holdout_by_count(
    accounts: DataFrame, per_class: int, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for up to ``per_class`` random accounts in each of the alert and safe classes."""
    checkpointed = checkpoint(accounts)
    listed = checkpointed.filter("list_class != 'unlisted'").select(
        "acct", "list_class"
    )
    return with_list_flags(
        checkpointed,
        held_out=top_n_per_group(
            listed, ["list_class"], f"{_random_key_expr(seed)}, acct", per_class
        ),
    )


def _with_random_rank(accounts: DataFrame, class_column: str, seed: int) -> DataFrame:
    """Add ``place``, a random zero-based row number within each class, and ``class_size``."""
    with_random_key = accounts.selectExpr("*", f"{_random_key_expr(seed)} AS lot")
    numbered = number_rows(
        with_random_key, [class_column, "lot", "acct"], "position"
    ).rows
    class_stats = aggregate(
        numbered, [class_column], first_position="min(position)", class_size="count(*)"
    )
    with_class_stats = Lookup(class_stats, [class_column]).attach(numbered, "acct")
    return with_class_stats.selectExpr("*", "position - first_position AS place")


def assign_holdout_by_ratio(
    accounts: DataFrame, class_column: str, denominator: int = 4, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for a stratified sample of exactly ``1 / denominator`` of each class, rounded down."""
    ranked = _with_random_rank(accounts, class_column, seed)
    return ranked.selectExpr(
        *accounts.columns, f"place < class_size DIV {denominator} AS held_out"
    )


def assign_folds(
    accounts: DataFrame, class_column: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random, stratified ``fold_no``. Within each class, fold sizes differ by at most one."""
    return _with_random_rank(accounts, class_column, seed).selectExpr(
        *accounts.columns, f"int(place % {num_folds}) AS fold_no"
    )


def class_balance(
    active: DataFrame, alerts: DataFrame, safe: DataFrame, holdout_size: int
) -> DataFrame:
    """Return one row with class sizes, counts of listed accounts without transfers, and the positive class weight."""
    account_sources = (
        active.selectExpr("acct", "'active' AS source")
        .union(alerts.selectExpr("acct", "'alert'"))
        .union(safe.selectExpr("acct", "'safe'"))
        .filter("acct IS NOT NULL")
    )
    accounts = aggregate(
        account_sources,
        ["acct"],
        **{name: f"bool_or(source = '{name}')" for name in ("active", "alert", "safe")},
    )
    counts = aggregate(
        accounts,
        [],
        n_accounts="count_if(active)",
        n_alert="count_if(active AND alert)",
        n_safe="count_if(active AND safe AND NOT alert)",
        n_unlisted="count_if(active AND NOT safe AND NOT alert)",
        n_both="count_if(active AND safe AND alert)",
        n_alert_inactive="count_if(alert AND NOT active)",
        n_safe_inactive="count_if(safe AND NOT active)",
    )
    return counts.selectExpr(
        "*",
        f"greatest(n_alert - {holdout_size}, 0) AS train_positive",
        f"n_unlisted + greatest(n_safe - {holdout_size}, 0) AS train_other",
    ).selectExpr("*", "try_divide(train_other, train_positive) AS positive_weight")
