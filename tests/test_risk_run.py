"""Tests for the end-to-end risk pipeline and the CLI."""

import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
import pytest

from fundtrail import cli
from fundtrail.catalog import JOBS
from fundtrail.settings import QUICK_ENCODER_TRAINING

STAGES = (
    "convert_lists",
    "convert_alerts",
    "convert_transfers",
    "validate",
    "embed",
    "tabulate",
    "flag",
)
SETTINGS = """
[encoder]
epochs = 1

[trees]
trees = 2
depth = 2

[self_training]
max_rounds = 2
holdout_per_class = 2
verdict_cut = 0.5
"""


def write_input_csvs(data_dir, csv_dir):
    for name in ("transfers", "alert_accts", "safe_accts", "predict_requests"):
        arrow_csv.write_csv(
            pq.read_table(f"{data_dir}/{name}.parquet"), csv_dir / f"{name}.csv"
        )


def count_stage_attempts(out_dir):
    return {
        stage.name: len(list(stage.glob("v*")))
        for stage in out_dir.iterdir()
        if stage.name != "manifests"
    }


def test_resolves_only_settings_groups_accepted_by_job(tmp_path):
    (tmp_path / "job.toml").write_text(
        "[rules]\nlarge_amount = 5\n[trees]\ndepth = 2\n"
    )
    options = cli.resolve_job_settings(
        JOBS["train_encoder_and_flag"], tmp_path / "job.toml", quick=True
    )
    assert (
        options["rules"].large_amount,
        options["trees"].depth,
        options["settings"].max_rounds,
    ) == (5, 2, 2)
    assert options["training"] == QUICK_ENCODER_TRAINING
    assert (
        cli.resolve_job_settings(JOBS["boosted_trees_scores"], None)["trees"].trees
        == 3000
    )
    assert (
        cli.resolve_job_settings(JOBS["first_digit_histogram"], tmp_path / "job.toml")
        == {}
    )
