"""All parameters that affect job results, with their production defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

SEED = 42


@dataclass(frozen=True)
class TransferRules:
    """Business rules for transfer dates, currency conversion, and the night, round and large flags."""

    origin: date = date(2024, 1, 1)
    home_currency: str = "TWD"
    bridge_currency: str = "USD"
    bridged_currencies: tuple[str, ...] = ("MXN",)
    rate_lookahead_days: int = 1400
    night_start: int = 23
    large_night_start: int = 22
    night_end: int = 6
    round_unit: int = 1000
    large_amount: int = 30000


@dataclass(frozen=True)
class GraphSettings:
    """Architecture and batching settings for the temporal graph network.

    An account's memory is updated once per batch, so batch sizes affect results. If
    ``order_by_clock`` is false, events within a day stay in arrival order. If ``time_in_minutes``
    is true, the network uses elapsed minutes instead of the decimal day-hour-minute key.
    """

    memory_dim: int = 128
    time_dim: int = 64
    node_hidden_dim: int = 64
    heads: int = 2
    neighbors: int = 15
    train_batch: int = 4096
    export_batch: int = 65536
    order_by_clock: bool = True
    time_in_minutes: bool = False


@dataclass(frozen=True)
class EncoderTraining:
    """Hyperparameters for training the graph network.

    Each Adam step averages the gradients of ``batches_per_step`` consecutive batches, computed in
    parallel with one task per batch. ``warm_up`` ramps up the learning rate over roughly the first
    twenty steps, which keeps a high rate from overshooting.
    """

    epochs: int = 50
    batches_per_step: int = 1
    learning_rate: float = 0.0001
    attention_dropout: float = 0.1
    warm_up: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class HeadTraining:
    """Hyperparameters for training only the link prediction head.

    Training stops early when the relative loss improvement over ``patience`` steps is below ``tolerance``.
    """

    max_steps: int = 60
    learning_rate: float = 0.005
    patience: int = 5
    tolerance: float = 0.005
    seed: int = SEED


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree ensemble.

    Setting ``validation_one_in`` to N holds out one in N training rows for early stopping. Boosting then
    stops at the first tree whose relative improvement in validation loss is below ``validation_tolerance``.
    """

    trees: int = 3000
    learning_rate: float = 0.003
    depth: int = 12
    row_sample: float = 0.8
    feature_sample: float = 1.0
    min_leaf_rows: int = 1
    validation_one_in: int | None = None
    validation_tolerance: float = 0.0
    seed: int = SEED


@dataclass(frozen=True)
class SelfTrainingSettings:
    """Pseudo-label thresholds, stopping criteria and the decision threshold for self-training.

    If ``positive_weight`` is None, it is derived from the class counts. ``distinct_inputs`` deduplicates
    training accounts with identical features, keeping the earliest labelled. ``tune_verdict_cut`` replaces
    ``verdict_cut`` with the threshold that maximizes holdout F1. Tuning needs a holdout with the same class
    balance as the labelled lists, so one in ``tuning_one_in`` accounts from each list is held out. Without
    tuning, the threshold applies to scores calibrated over ``calibration_folds`` folds; 0 disables calibration.
    """

    max_rounds: int = 100
    holdout_per_class: int = 10
    upper_cut: float = 0.95
    upper_fallback: float = 0.8
    lower_cut: float = 0.05
    lower_fallback: float = 0.2
    patience: int = 10
    f1_tolerance: float = 0.01
    positive_weight: float | None = None
    distinct_inputs: bool = False
    verdict_round: int = 2
    verdict_cut: float = 0.9999995
    tune_verdict_cut: bool = False
    tuning_one_in: int = 4
    calibration_folds: int = 3
    seed: int = SEED


RULES = TransferRules()
GRAPH = GraphSettings()
ENCODER_TRAINING = EncoderTraining()
HEAD_TRAINING = HeadTraining()
TREES = TreeSettings()
SELF_TRAINING = SelfTrainingSettings()

# MLlib runs one Spark job per tree level, so the full settings take hours. These take seconds.
QUICK_TREES = TreeSettings(
    trees=12, learning_rate=0.3, depth=3, feature_sample=0.3, min_leaf_rows=5
)
QUICK_SELF_TRAINING = SelfTrainingSettings(max_rounds=2)
# Still trains for 50 epochs on all events, but with about 1/16 as many Spark jobs.
QUICK_ENCODER_TRAINING = EncoderTraining(
    batches_per_step=16, learning_rate=0.002, warm_up=True
)
