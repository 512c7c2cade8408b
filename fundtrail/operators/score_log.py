"""Thresholds, pseudo-labels and evaluation metrics computed from the self-training score log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fundtrail.functions import metrics
from fundtrail.functions.literals import double
from fundtrail.operators.grouping import aggregate, top_n_per_group
from fundtrail.operators.joins import Lookup, with_list_flags
from fundtrail.operators.labels import SEED_LABEL_EXPR, with_list_class
from fundtrail.operators.ordering import with_running_totals
from fundtrail.operators.transfers import explode_legs, with_derived_columns
from fundtrail.settings import RULES, SELF_TRAINING, SelfTrainingSettings, TransferRules
from fundtrail.sources.scratch import checkpoint

ROUND_KEYS = ["run_id", "round_no"]

_IS_PROBABILITY = "score BETWEEN 0 AND 1"


def distinct_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the distinct log rows with a score between 0 and 1."""
    return score_log.filter(_IS_PROBABILITY).distinct()


def compute_thresholds(
    score_log: DataFrame, settings: SelfTrainingSettings = SELF_TRAINING
) -> DataFrame:
    """Compute each round's score range, pseudo-label thresholds and number of scores beyond each threshold."""
    label_expr = metrics.pseudo_label("score", settings)
    return aggregate(
        distinct_valid_scores(score_log).filter("NOT held_out"),
        ROUND_KEYS,
        n_scored="count(*)",
        max_score="max(score)",
        min_score="min(score)",
        upper_cut=metrics.upper_cut("max(score)", settings),
        lower_cut=metrics.lower_cut("min(score)", settings),
        n_above=f"count_if({label_expr} = 1)",
        n_below=f"count_if({label_expr} = 0)",
    )


def assign_pseudo_labels(
    score_log: DataFrame,
    alerts: DataFrame,
    safe_accounts: DataFrame,
    settings: SelfTrainingSettings = SELF_TRAINING,
) -> DataFrame:
    """Label each run's accounts with their seed label if listed, otherwise their first confident pseudo-label."""
    scored = score_log.filter(f"{_IS_PROBABILITY} AND NOT held_out").selectExpr(
        "*", f"{metrics.pseudo_label('score', settings)} AS verdict"
    )
    first_labels = aggregate(
        scored,
        ["run_id", "acct"],
        first_verdict="min_by(verdict, round_no) FILTER (WHERE verdict IS NOT NULL)",
        first_round="min(round_no) FILTER (WHERE verdict IS NOT NULL)",
    )
    labelled = with_list_class(first_labels, alerts, safe_accounts).selectExpr(
        "run_id",
        "acct",
        f"coalesce({SEED_LABEL_EXPR}, first_verdict) AS label",
        "if(list_class = 'unlisted', first_round, 0) AS added_round",
        "list_class != 'unlisted' AS is_listed",
    )
    return labelled.filter("label IS NOT NULL")


def deduplicate_by_embedding(labelled: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Keep one row per run and embedding, preferring the earliest round, then a positive label, then the lowest id."""
    groups = aggregate(
        labelled.join(embeddings, "acct"),
        ["run_id", "embedding"],
        kept="min(struct(added_round, -label AS positive_first, acct, label))",
        n_merged="count(*)",
        n_positive="count_if(label = 1)",
    )
    conflicts_expr = (
        "if(kept.label = 1, n_merged - n_positive, n_positive) AS n_conflicts"
    )
    return groups.selectExpr(
        "run_id",
        "kept.acct",
        "kept.label",
        "kept.added_round",
        "n_merged",
        conflicts_expr,
    )


def holdout_f1(
    score_log: DataFrame,
    alerts: DataFrame,
    settings: SelfTrainingSettings = SELF_TRAINING,
) -> DataFrame:
    """Compute each round's confusion counts and F1 on the holdout set, using the round's upper threshold."""
    thresholds = checkpoint(
        aggregate(
            score_log.filter(f"{_IS_PROBABILITY} AND NOT held_out"),
            ROUND_KEYS,
            upper_cut=metrics.upper_cut("max(score)", settings),
        )
    )
    holdout = Lookup(thresholds, ROUND_KEYS).attach(
        distinct_valid_scores(score_log).filter("held_out"), "acct", how="inner"
    )
    confusion_exprs = metrics.confusion_counts("score > upper_cut", "is_alert")
    counts = aggregate(
        with_list_flags(holdout, is_alert=alerts), ROUND_KEYS, **confusion_exprs
    )
    return (
        thresholds.join(counts, ROUND_KEYS, "left")
        .fillna(0, list(confusion_exprs))
        .selectExpr("*", f"{metrics.F1} AS f1")
    )


def check_convergence(
    score_log: DataFrame,
    alerts: DataFrame,
    safe_accounts: DataFrame,
    settings: SelfTrainingSettings = SELF_TRAINING,
) -> DataFrame:
    """Return each round's training set size and F1, with flags for convergence and the run's stopping round."""
    # Pseudo-labels count from the round after they were added. Listed accounts get a null round,
    # which sorts first, so they count from the start.
    added_counts = aggregate(
        assign_pseudo_labels(score_log, alerts, safe_accounts, settings),
        ["run_id", "if(is_listed, NULL, added_round + 1L) AS round_no"],
        added="count(*)",
    )
    window_spec = "PARTITION BY run_id ORDER BY round_no"
    patience_window = f"OVER ({window_spec} ROWS {settings.patience - 1} PRECEDING)"
    converged_expr = f"""row_number() OVER ({window_spec}) > {settings.patience}
        AND min(train_size) {patience_window} = max(train_size) {patience_window}
        AND stddev_pop(f1) {patience_window} < {double(settings.f1_tolerance)}"""
    run_window = "OVER (PARTITION BY run_id)"
    stop_round_expr = f"coalesce(min(if(converged, round_no, NULL)) {run_window}, max(round_no) {run_window})"
    return (
        holdout_f1(score_log, alerts, settings)
        .select(*ROUND_KEYS, "f1")
        .unionByName(added_counts, allowMissingColumns=True)
        .selectExpr(
            *ROUND_KEYS,
            f"coalesce(sum(added) OVER ({window_spec}), 0) AS train_size",
            "f1",
        )
        .filter("f1 IS NOT NULL")
        .selectExpr("*", f"{converged_expr} AS converged")
        .selectExpr("*", f"round_no = {stop_round_expr} AS is_stop")
        .withColumn("round_no", expr("int(round_no)"))
    )


def compute_account_losses(
    score_log: DataFrame,
    alerts: DataFrame,
    alpha: float = 0.25,
    gamma: float = 2.0,
    epsilon: float = 1e-7,
) -> DataFrame:
    """Compute the log loss and focal loss of each distinct valid score."""
    p = f"least(greatest(score, {double(epsilon)}), {double(1 - epsilon)})"
    labelled = with_list_flags(
        distinct_valid_scores(score_log), is_alert=alerts
    ).selectExpr("*", f"if(is_alert, {p}, 1 - {p}) AS p_true")
    class_weight = f"if(is_alert, {double(alpha)}, {double(1 - alpha)})"
    focal_loss_expr = f"-{class_weight} * pow(1 - p_true, {double(gamma)}) * ln(p_true)"
    return labelled.selectExpr(
        *ROUND_KEYS,
        "acct",
        "held_out",
        "is_alert",
        "score",
        "-ln(p_true) AS log_loss",
        f"{focal_loss_expr} AS focal_loss",
    )


def compute_mean_losses(losses: DataFrame) -> DataFrame:
    """Average the output of ``compute_account_losses`` per round, separately for holdout and training accounts."""
    return aggregate(
        losses,
        [*ROUND_KEYS, "held_out"],
        n_scored="count(*)",
        n_positive="count_if(is_alert)",
        mean_log_loss="avg(log_loss)",
        mean_focal_loss="avg(focal_loss)",
    )


def threshold_curve(score_log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each round's holdout precision, recall and F1 at every threshold, and flag the one with the best F1."""
    holdout = with_list_flags(
        distinct_valid_scores(score_log).filter("held_out"), is_alert=alerts
    )
    score_counts = aggregate(
        holdout,
        [*ROUND_KEYS, "score AS cut"],
        hits="count_if(is_alert)",
        misses="count_if(NOT is_alert)",
    )
    curve = checkpoint(
        with_running_totals(score_counts, ROUND_KEYS, desc("cut"), ["hits", "misses"])
        .selectExpr(
            *ROUND_KEYS,
            "cut",
            "hits_before AS tp",
            "misses_before AS fp",
            "hits_total - hits_before AS fn",
        )
        .selectExpr(
            "*",
            f"{metrics.safe_divide('tp', 'tp + fp')} AS precision_value",
            f"{metrics.safe_divide('tp', 'tp + fn')} AS recall_value",
            f"{metrics.F1} AS f1",
        )
    )
    best_thresholds = Lookup(
        top_n_per_group(curve, ROUND_KEYS, "f1 DESC, cut DESC", 1).select(
            *ROUND_KEYS, "cut"
        ),
        ROUND_KEYS,
    )
    return best_thresholds.attach(curve, "cut", prefix="best_").selectExpr(
        *curve.columns, "cut = best_cut AS is_best"
    )


def get_latest_scores(score_log: DataFrame, round_no: int | None = None) -> DataFrame:
    """Return ``acct`` and ``score`` for one round of the latest run, defaulting to its last round."""
    latest = (
        score_log.filter(_IS_PROBABILITY)
        .select(*ROUND_KEYS)
        .orderBy(*map(desc, ROUND_KEYS))
        .first()
    )
    if latest is None:
        return score_log.select("acct", "score").limit(0)
    round_filter = f"run_id = {latest.run_id} AND round_no = {latest.round_no if round_no is None else round_no}"
    return distinct_valid_scores(score_log).filter(round_filter).select("acct", "score")


def predict_labels(
    requests: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Label each request 1 if its account's score is strictly above the threshold, otherwise 0."""
    scored = Lookup(scores, ["acct"]).attach(
        requests.select("request_pos", "acct"), "request_pos"
    )
    return scored.selectExpr(
        "request_pos",
        "acct",
        "score",
        f"int((score > {double(threshold)}) IS TRUE) AS label",
    )


def build_review_queue(
    scores: DataFrame,
    transfers: DataFrame,
    listed_accounts: DataFrame,
    limit: int = 100,
    rules: TransferRules = RULES,
) -> DataFrame:
    """Rank the highest-scoring unlisted accounts, breaking ties by descending transfer count."""
    activity = aggregate(
        explode_legs(with_derived_columns(transfers, rules)),
        ["acct"],
        n_transfers="count(*)",
        n_night="count_if(is_night)",
    )
    candidates = (
        scores.join(listed_accounts.distinct(), "acct", "left_anti")
        .join(activity, "acct", "left")
        .fillna(0)
    )
    queue = candidates.orderBy(desc("score"), desc("n_transfers"), "acct").limit(limit)
    # The unpartitioned window only processes the rows that remain after the limit.
    return queue.selectExpr(
        "row_number() OVER (ORDER BY score DESC, n_transfers DESC, acct) AS queue_pos",
        "*",
    )
