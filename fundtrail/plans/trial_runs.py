"""Model training jobs with reduced settings for quick trial runs.

These jobs take hours with their default settings. A trial run still reads the full dataset and records
its settings like any other run. ``fundtrail job --quick`` uses the same reduced settings.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fundtrail.plans import (
    classifiers,
    graph_training,
    model_audit,
    monitoring,
    self_training,
)
from fundtrail.settings import (
    QUICK_ENCODER_TRAINING,
    QUICK_SELF_TRAINING,
    QUICK_TREES,
    TREES,
)

_QUICK_TRAINING_KWARGS = {"trees": QUICK_TREES, "settings": QUICK_SELF_TRAINING}


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.boosted_trees_scores(spark, data_dir, trees=QUICK_TREES)


def rescore_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.rescore_with_saved_model(spark, data_dir, trees=QUICK_TREES)


def embedding_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.embedding_ablation(spark, data_dir, trees=QUICK_TREES)


def trained_embedding_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.trained_embedding_ablation(
        spark, data_dir, trees=QUICK_TREES, training=QUICK_ENCODER_TRAINING
    )


def pu_self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.pu_self_training(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def pu_custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.pu_custom_estimator(
        spark, data_dir, settings=QUICK_SELF_TRAINING
    )


def pu_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    resume_settings = replace(
        QUICK_SELF_TRAINING, max_rounds=QUICK_SELF_TRAINING.max_rounds + 1
    )
    return self_training.pu_training_resume(
        spark, data_dir, trees=QUICK_TREES, settings=resume_settings
    )


def pu_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.pu_learning_curves(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def pu_hidden_alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.pu_hidden_alert_recovery(
        spark, data_dir, **_QUICK_TRAINING_KWARGS
    )


def flag_requested_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.flag_requested_accounts(
        spark, data_dir, **_QUICK_TRAINING_KWARGS
    )


def flag_with_tuned_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.flag_with_tuned_cut(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def calibrated_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.calibrated_verdicts(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model with fewer trees but the same depth and inputs as the full model."""
    return model_audit.publish_model(
        spark, data_dir, trees=replace(TREES, trees=QUICK_TREES.trees)
    )


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_audit.explain_risk_scores(spark, data_dir, trees=QUICK_TREES)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.walk_forward_backtest(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def tune_confidence_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.tune_confidence_cuts(spark, data_dir, **_QUICK_TRAINING_KWARGS)


def train_encoder_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return self_training.train_encoder_and_flag(
        spark, data_dir, training=QUICK_ENCODER_TRAINING, **_QUICK_TRAINING_KWARGS
    )


def encoder_epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_training.encoder_epoch_losses(
        spark, data_dir, training=QUICK_ENCODER_TRAINING
    )


def train_and_export_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_training.train_and_export_embeddings(
        spark, data_dir, training=QUICK_ENCODER_TRAINING
    )
