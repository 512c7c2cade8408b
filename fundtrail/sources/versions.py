"""Versioned outputs with atomic commits.

Each attempt writes to its own directory and then creates a commit marker. Readers only follow
the markers, so partial output is never visible and nothing has to be deleted or overwritten.
Each root supports a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundtrail.sources import files, scratch
from fundtrail.sources.schemas import Schema


class VersionStore:
    """Tracks the committed version directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        rolled_back = set(files.list_names(spark, f"{root}/_withdrawn"))
        committed = set(files.list_names(spark, f"{root}/_finished")) - rolled_back
        self.folders = dict(
            sorted(
                (int(name[1:].split(".")[0]), f"{root}/{name}") for name in committed
            )
        )
        self.withdrawn = [f"{root}/{name}" for name in sorted(rolled_back)]
        # Versions written by this instance, which are the only ones it may discard.
        self.made: dict[int, str] = {}

    @property
    def latest(self) -> int | None:
        return next(reversed(self.folders), None)

    @property
    def current(self) -> str:
        """The directory of the latest version, which supersedes all earlier ones."""
        if not self.folders:
            raise FileNotFoundError(f"no finished output in {self.root}")
        return self.folders[self.latest]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and commit it as ``version`` (by default the next) if the block succeeds."""
        if version is None:
            version = self.latest + 1 if self.folders else 0
        if self.folders and version <= self.latest:
            raise FileExistsError(
                f"version {version} of {self.root}, or a later one, is already finished"
            )
        name = f"v{version}.{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        files.touch(self.spark, f"{self.root}/_finished/{name}")
        self.folders[version] = self.made[version] = f"{self.root}/{name}"

    def discard_rows(self, version: int) -> None:
        """Delete the ``rows`` of a version written by this instance. It is marked as discarded but stays committed."""
        version_dir = self.made.pop(version)
        files.touch(self.spark, f"{version_dir}/_discarded")
        fs, path = files.resolve_path(self.spark, f"{version_dir}/rows")
        fs.delete(path, True)

    def withdraw_from(self, version: int) -> None:
        """Roll back ``version`` and all later versions, newest first, without deleting their directories."""
        while self.folders and self.latest >= version:
            files.touch(
                self.spark, f"{self.root}/_withdrawn/{self.current.rpartition('/')[2]}"
            )
            self.made.pop(self.latest, None)
            self.withdrawn.append(self.folders.popitem()[1])

    def read_all(self, table: str, schema: Schema) -> DataFrame:
        """Read an append-only table across all committed versions."""
        return files.read_parquet(
            self.spark,
            schema,
            *(f"{version_dir}/{table}" for version_dir in self.folders.values()),
        )


def is_discarded(spark: SparkSession, version_dir: str) -> bool:
    return files.exists(spark, f"{version_dir}/_discarded")


def publish_version(spark: SparkSession, out_dir: str | None):
    """Write the next version of a job's output, by default under the shared checkpoint directory."""
    return VersionStore(
        spark, out_dir or scratch.new_scratch_path(spark, "output")
    ).writing()


def latest_output_path(spark: SparkSession, out_dir: str) -> str:
    """Return the path of a job's latest committed output."""
    return VersionStore(spark, out_dir).current


def fingerprint(df: DataFrame, *extra_inputs: bytes) -> str:
    """Return a short content hash of distinct rows and extra inputs, used as a key for resuming partial work."""
    (content_hash,) = df.selectExpr("bit_xor(xxhash64(*))").first()
    return hashlib.sha256(
        b"".join([str(content_hash).encode(), *extra_inputs])
    ).hexdigest()[:16]


def pin_run_dependency(
    spark: SparkSession, run_dir: str, name: str, value: object
) -> None:
    """Record a dependency of a restartable run, and raise ValueError if it has changed on resume."""
    store = VersionStore(spark, f"{run_dir}/{name}")
    if not store.folders:
        with store.writing() as version_dir:
            files.write_json(spark, f"{version_dir}/{name}.json", value)
    elif files.read_json(spark, f"{store.current}/{name}.json") != json.loads(
        json.dumps(value, default=str)
    ):
        raise ValueError(f"{run_dir} holds a run with other {name}; use a new folder")
