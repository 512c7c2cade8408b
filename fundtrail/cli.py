"""Find suspicious accounts in bank transfers. Master and cluster settings come from spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from fundtrail.catalog import JOBS
from fundtrail.plans.risk_run import RunSettings, risk_run, verdict_path
from fundtrail.session import build_session
from fundtrail.settings import (
    ENCODER_TRAINING,
    QUICK_ENCODER_TRAINING,
    QUICK_SELF_TRAINING,
    QUICK_TREES,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundtrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    job = subparsers.add_parser("job", help="run one job")
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("data_dir", help="folder or file of the job's input")
    job.add_argument(
        "--out-dir", help="where a job that stores tables, models or state keeps them"
    )
    job.add_argument(
        "--result",
        help="write the returned rows as Parquet to this new path instead of showing some",
    )

    run = subparsers.add_parser(
        "run", help="go from delivered CSV files to the verdict file"
    )
    run.add_argument("input_dir", help="folder of the CSV files")
    run.add_argument(
        "out_dir", help="folder of the run; give it again to continue a stopped run"
    )
    run.add_argument(
        "--lookup-dir", help="folder of the rates and weights, if not the input folder"
    )
    for command in (job, run):
        command.add_argument(
            "--settings",
            type=Path,
            help="TOML file of settings that differ from the defaults",
        )
        command.add_argument(
            "--quick",
            action="store_true",
            help="start from the small model settings of a trial run",
        )
    return parser


def load_settings(path: Path | None, quick: bool = False) -> RunSettings:
    """Load settings from a TOML file whose tables and keys override the fields of ``RunSettings``."""
    settings = (
        RunSettings(trees=QUICK_TREES, self_training=QUICK_SELF_TRAINING)
        if quick
        else RunSettings()
    )
    encoder = QUICK_ENCODER_TRAINING if quick else ENCODER_TRAINING
    for name, value in (tomllib.loads(path.read_text()) if path else {}).items():
        if isinstance(value, dict):
            value = replace(
                encoder if name == "encoder" else getattr(settings, name), **value
            )
        settings = replace(settings, **{name: value})
    return settings


def resolve_job_settings(
    job: Callable, path: Path | None, quick: bool = False
) -> dict[str, object]:
    """Return the job's settings groups as keyword arguments, matched to its parameters by type annotation."""
    settings = load_settings(path, quick)
    encoder = settings.encoder or (
        QUICK_ENCODER_TRAINING if quick else ENCODER_TRAINING
    )
    groups = (
        settings.rules,
        settings.graph,
        settings.trees,
        settings.self_training,
        encoder,
    )
    by_type = {type(group).__name__: group for group in groups}
    return {
        name: by_type[type_name]
        for name, type_name in inspect.get_annotations(job).items()
        if type_name in by_type
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "job"
        and args.out_dir
        and "out_dir" not in inspect.signature(JOBS[args.name]).parameters
    ):
        parser.error(f"{args.name} stores nothing of its own; use --result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundtrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "run":
        risk_run(
            spark,
            args.input_dir,
            args.out_dir,
            load_settings(args.settings, args.quick),
            args.lookup_dir,
        )
        print(verdict_path(spark, args.out_dir))
        return
    options = resolve_job_settings(JOBS[args.name], args.settings, args.quick)
    result = JOBS[args.name](
        spark,
        args.data_dir,
        **options,
        **({"out_dir": args.out_dir} if args.out_dir else {}),
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
