"""Merge-on-read Parquet tables that are updated by writing only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundtrail.operators.grouping import top_n_per_group
from fundtrail.sources import files
from fundtrail.sources.schemas import Schema
from fundtrail.sources.scratch import checkpoint
from fundtrail.sources.versions import VersionStore

# Number of runs at one level that are compacted into a single run at the next. This keeps both read
# amplification (directories opened) and write amplification logarithmic in the number of commits.
RUNS_PER_COMPACTION = 24

# Maximum number of cell values to push down as a filter. Above this, a read scans the table with the same result.
_MAX_LOOKUP_CELLS = 1024
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "96",
    "parquet.enable.dictionary": "false",
}
# For longer IN lists, Parquet's page index prunes on the minimum and maximum values only.
_MAX_IN_LIST_SIZE = 10


def bucket_expr(*columns: str) -> str:
    return f"hash({', '.join(columns)})"


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    if len(values) <= _MAX_IN_LIST_SIZE:
        return f"{column} IN ({', '.join(map(str, values)) or 'NULL'})"
    return f"({_build_in_predicate(column, values[: len(values) // 2])} OR {_build_in_predicate(column, values[len(values) // 2 :])})"


class Run(NamedTuple):
    """A directory covering the commits from version ``first`` up to the next run."""

    folder: str
    first: int
    level: int


class ChangeLog:
    """Append-only tables that are committed atomically under increasing version numbers.

    ``cells`` optionally maps a table to integer clustering expressions over its keys. Files are sorted
    by these expressions and written in small pages, so key lookups can skip unrelated pages.
    """

    cells: Mapping[str, Sequence[str]] = {}
    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Schema]):
        self.spark = spark
        self.tables = tables
        self.changes = VersionStore(spark, f"{root}/changes")
        self.merges = VersionStore(spark, f"{root}/merges")
        self.runs = self._find_runs()

    @property
    def version(self) -> int | None:
        """The latest committed version, or None for a new table."""
        return self.changes.latest

    @property
    def next_version(self) -> int:
        return 0 if self.version is None else self.version + 1

    def has_applied(self, version: int) -> bool:
        return self.version is not None and version <= self.version

    def read_log(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``only``, which must have the columns its ``cells`` reference."""
        df = self._stored(table, self.runs)
        if only is not None:
            for i, cell_expr in enumerate(self.cells.get(table, ())):
                cell_values = [
                    row[0]
                    for row in only.selectExpr(cell_expr)
                    .distinct()
                    .take(_MAX_LOOKUP_CELLS + 1)
                ]
                df = (
                    df.filter(_build_in_predicate(f"cell_{i}", cell_values))
                    if len(cell_values) <= _MAX_LOOKUP_CELLS
                    else df
                )
            df = df.join(only, only.columns, "left_semi")
        return df.selectExpr(*self.tables[table])

    def append(self, version: int, **table_dfs: DataFrame) -> None:
        if self.has_applied(version):
            raise ValueError(
                f"change {version} is not newer than the stored version {self.version}"
            )
        with self.changes.writing(version) as version_dir:
            for table, df in table_dfs.items():
                self._write(table, df, version_dir)
        self.runs.append(Run(version_dir, version, 0))
        self._merge_full_levels()

    def rewind(self, version: int) -> None:
        """Roll back ``version`` and all later commits so that they can be reapplied."""
        self.merges.withdraw_from(version)
        self.changes.withdraw_from(version)
        self.runs = self._find_runs()

    def _condensed(self, table: str, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when combining multiple runs of a table."""
        return rows

    def _merge_full_levels(self) -> None:
        level = 0
        while (
            sum(run.level == level for run in self.runs) + (level > 0)
            >= RUNS_PER_COMPACTION
        ):
            level += 1
        if runs_to_compact := [run for run in self.runs if run.level < level]:
            self._merge_runs(runs_to_compact, level, self._condensed)

    def _merge_runs(
        self,
        runs: Sequence[Run],
        level: int,
        compact_fn: Callable[[str, DataFrame], DataFrame],
    ) -> None:
        """Compact the given trailing runs into a single run."""
        with self.merges.writing(self.version) as run_dir:
            for table, schema in self.tables.items():
                self._write(
                    table,
                    compact_fn(table, self._stored(table, runs).select(*schema)),
                    run_dir,
                )
            files.write_json(
                self.spark,
                f"{run_dir}/run.json",
                {"first": runs[0].first, "level": level},
            )
        self.runs[-len(runs) :] = [Run(run_dir, runs[0].first, level)]

    def _find_runs(self) -> list[Run]:
        runs: list[Run] = []
        for last_version, run_dir in reversed(self.merges.folders.items()):
            if not runs or last_version < runs[0].first:
                runs.insert(
                    0,
                    Run(run_dir, **files.read_json(self.spark, f"{run_dir}/run.json")),
                )
        last_compacted = self.merges.latest
        return runs + [
            Run(run_dir, version, 0)
            for version, run_dir in self.changes.folders.items()
            if last_compacted is None or version > last_compacted
        ]

    def _cell_columns(self, table: str) -> dict[str, Column]:
        return {
            f"cell_{i}": expr(f"bigint({cell_expr})")
            for i, cell_expr in enumerate(self.cells.get(table, ()))
        }

    def _stored_schema(self, table: str) -> Schema:
        return {
            **self.tables[table],
            **dict.fromkeys(self._cell_columns(table), "bigint"),
        }

    def _write(self, table: str, rows: DataFrame, run_dir: str) -> None:
        if cell_columns := self._cell_columns(table):
            rows = rows.withColumns(cell_columns).sortWithinPartitions(*cell_columns)
        rows.write.options(
            **{**(SMALL_PAGE_OPTIONS if cell_columns else {}), **self.write_options}
        ).parquet(f"{run_dir}/{table}")

    def _stored(self, table: str, runs: Sequence[Run]) -> DataFrame:
        paths = [
            path
            for run in runs
            if files.exists(self.spark, path := f"{run.folder}/{table}")
        ]
        return files.read_parquet(self.spark, self._stored_schema(table), *paths)


class UpsertTable(ChangeLog):
    """A keyed table with last-write-wins semantics. A row's ``version`` is the commit that last wrote it.

    Subclasses may declare ``logs``: append-only tables that are committed atomically with the rows.
    """

    logs: Mapping[str, Schema] = {}

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], schema: Schema
    ):
        self.keys = list(keys)
        self.schema = {**schema, "version": "bigint"}
        super().__init__(spark, root, {"rows": self.schema, **self.logs})

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by ``only``, a DataFrame of some or all key columns."""
        df = self.read_log("rows", only)
        return self._condensed("rows", df) if len(self.runs) > 1 else df

    def upsert(self, version: int, rows: DataFrame, **log_dfs: DataFrame) -> None:
        """Insert or replace ``rows`` and append to the named logs, all in one commit."""
        self.append(
            version, rows=rows.selectExpr("*", f"{version}L AS version"), **log_dfs
        )

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows. Repeating the call with the same rows is a no-op."""
        if self.version is None:
            self.upsert(0, rows)
        elif not (
            changed_df := checkpoint(rows.exceptAll(self.read().select(*rows.columns)))
        ).isEmpty():
            self.upsert(self.next_version, changed_df)

    def _condensed(self, table: str, rows: DataFrame) -> DataFrame:
        return (
            top_n_per_group(rows, self.keys, "version DESC", 1)
            if table == "rows"
            else rows
        )
