"""Versioned Parquet tables shared between jobs.

Spark's overwrite mode deletes existing data before writing, and its append mode duplicates rows
when a run is restarted. Each write therefore goes to a new directory, ``<table>/version=<n>``, and
is committed by adding an empty marker file. A table consists of its latest overwrite plus all
subsequent appends. This requires no renames or deletes, so it is also safe on object stores.

Two small metadata files, written before the commit marker, track the latest version and each run's
attempts, so write cost is independent of the number of versions. Each table supports only one writer
at a time. Readers need no coordination.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharesift.operators.frames import (
    enforce_schema,
    keep_columns,
    reject_extra_columns,
    union_by_name,
)
from sharesift.schemas import SEQUENCE_COLUMNS, TABLE_SCHEMAS, PARTITION_COLUMNS
from sharesift.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

VERSION = "version"
REPLACED, APPENDED = "REPLACED", "APPENDED"


class EmptyOverwriteError(ValueError):
    """Raised on an attempt to overwrite a table with no rows, which suggests a failed crawl."""


class TableVersion(NamedTuple):
    """A committed write to a table."""

    number: int
    action: str
    run_id: str


class TableStore:
    """A directory of tables supporting full overwrites and idempotent per-run appends."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return any(self._newest_first(table))

    def has_run(self, table: str, run_id: str) -> bool:
        """Return whether the run has committed a write to the table, even if it was later overwritten."""
        return bool(self._attempts(table, run_id))

    def last_count(self, table: str) -> int | None:
        """Return the high-water mark of the table's sequence column without scanning the data."""
        latest = next(self._newest_first(table), None)
        return latest and self._manifest(table, latest)["last_count"]

    def live_versions(self, table: str) -> list[TableVersion]:
        """Return the latest overwrite and the latest committed attempt of each run appended after it."""
        appends_by_run: dict[str, TableVersion] = {}
        for version in self._newest_first(table):
            if version.action == REPLACED:
                return sorted([version, *appends_by_run.values()])
            appends_by_run.setdefault(version.run_id, version)
        return sorted(appends_by_run.values())

    def folder(self, table: str, version_number: int | str) -> str:
        """Return the directory path for a version number or glob pattern."""
        return f"{self.root}/{table}/{VERSION}={version_number}"

    def live_folders(self, table: str) -> list[str]:
        """Return the directories in the table's current snapshot, for external readers."""
        return [
            self.folder(table, version.number) for version in self.live_versions(table)
        ]

    def read(self, table: str, with_version: bool = False) -> DataFrame:
        """Read the table's current snapshot. ``with_version`` adds each row's version number."""
        versions = self.live_versions(table)
        if not versions:
            raise FileNotFoundError(f"the store {self.root} has no table {table}")
        df = self._scan(table, versions)
        return df if with_version else df.drop(VERSION)

    def read_run(self, table: str, run_id: str) -> DataFrame:
        """Read the rows written by the given run."""
        attempts = self._attempts(table, run_id)
        if not attempts:
            raise FileNotFoundError(f"run {run_id} has not written {table}")
        return self._scan(table, attempts[-1:]).drop(VERSION)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        run_id: str = "",
        *,
        allow_empty: bool = False,
        split_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the new version, read back from storage.

        ``check`` validates the written rows before the commit. The existing table is left unchanged
        if ``check`` raises, the write fails, or the input is empty and ``allow_empty`` is false.
        """

        def validate(written_df: DataFrame) -> None:
            if not allow_empty and written_df.isEmpty():
                raise EmptyOverwriteError(f"refusing to replace {table} with no rows")
            if check:
                check(written_df)

        return self._write(table, rows, REPLACED, run_id, split_by, validate)

    def append(
        self,
        table: str,
        rows: DataFrame,
        run_id: str,
        *,
        split_by: Sequence[str] = (),
        rewrite: bool = False,
    ) -> DataFrame:
        """Append a run's rows idempotently, creating the table if needed, and return them from storage.

        If the run has already appended, its existing rows are kept, or superseded if ``rewrite`` is set.
        Input with columns not in the table is rejected.
        """
        if not rewrite and self.has_run(table, run_id):
            return self.read_run(table, run_id)
        latest = next(self._newest_first(table), None)
        if schema := (
            self._schema(table, latest) if latest else TABLE_SCHEMAS.get(table)
        ):
            rows = enforce_schema(reject_extra_columns(rows, schema.names), schema)
        return self._write(
            table, rows, APPENDED, run_id, split_by, lambda written_df: None
        )

    def replace_files(
        self, name: str, write: Callable[[str], None], run_id: str = ""
    ) -> str:
        """Overwrite a non-Parquet output by calling ``write`` on a new version directory, and return its path."""
        version_dir = self._new_folder(name, run_id)
        write(version_dir)
        self._mark(version_dir, REPLACED, run_id)
        return version_dir

    def _write(
        self,
        table: str,
        rows: DataFrame,
        action: str,
        run_id: str,
        split_by: Sequence[str],
        validate: Callable[[DataFrame], None],
    ) -> DataFrame:
        schema = (
            enforce_schema(rows, TABLE_SCHEMAS[table]).schema
            if table in TABLE_SCHEMAS
            else rows.schema
        )
        rows = keep_columns(rows, list(dict.fromkeys([*schema.names, *split_by])))
        if action == APPENDED and table in PARTITION_COLUMNS:
            split_by = list(PARTITION_COLUMNS[table])
            rows = rows.withColumns(
                {name: F.expr(expr) for name, expr in PARTITION_COLUMNS[table].items()}
            )
        observation = Observation()
        if table in SEQUENCE_COLUMNS:
            high_water_mark = F.greatest(
                F.max(SEQUENCE_COLUMNS[table]), F.lit(self.last_count(table))
            )
            rows = rows.observe(observation, high_water_mark.alias("last_count"))
        version_dir = self._new_folder(table, run_id)
        rows.write.parquet(version_dir, partitionBy=list(split_by) or None)
        written_df = keep_columns(
            self.spark.read.schema(schema).parquet(version_dir), schema.names
        )
        validate(written_df)
        manifest = {
            "schema": written_df.schema.jsonValue(),
            **(observation.get if table in SEQUENCE_COLUMNS else {}),
        }
        self.files.write_text(f"{version_dir}/_manifest.json", json.dumps(manifest))
        self._mark(version_dir, action, run_id)
        return written_df

    def _scan(self, table: str, versions: list[TableVersion]) -> DataFrame:
        schema = self._schema(table, versions[-1]).add(VERSION, "integer")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        # Scan separately, since an overwrite may be partitioned while the appends are not.
        scans = (
            reader.parquet(*version_dirs)
            for action in (REPLACED, APPENDED)
            if (
                version_dirs := [
                    self.folder(table, v.number) for v in versions if v.action == action
                ]
            )
        )
        return keep_columns(union_by_name(scans), schema.names)

    def _newest_first(self, table: str) -> Iterator[TableVersion]:
        return self._finished(table, range(self._latest_number(table), 0, -1))

    def _finished(
        self, table: str, version_numbers: Iterable[int]
    ) -> Iterator[TableVersion]:
        for version_number in version_numbers:
            for marker_path in self.files.glob(
                f"{self.folder(table, version_number)}/_*_BY_*"
            ):
                action, _, run_id = marker_path.rpartition("/_")[2].partition("_BY_")
                yield TableVersion(version_number, action, unquote(run_id))

    def _latest_number(self, table: str) -> int:
        """Return the latest allocated version, listing directories if the pointer file is missing or truncated."""
        pointer_path = f"{self.root}/{table}/_latest"
        if self.files.exists(pointer_path) and (
            text := self.files.read_text(pointer_path)
        ).endswith("\n"):
            return int(text)
        return max(self._numbers(self.folder(table, "*")), default=0)

    def _attempts(self, table: str, run_id: str) -> list[TableVersion]:
        version_numbers = self._numbers(self._attempt_note(table, run_id, "*"))
        return [
            version
            for version in self._finished(table, version_numbers)
            if version.run_id == run_id
        ]

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(int(path.rpartition("=")[2]) for path in self.files.glob(pattern))

    def _manifest(self, table: str, version: TableVersion) -> dict:
        return json.loads(
            self.files.read_text(f"{self.folder(table, version.number)}/_manifest.json")
        )

    def _schema(self, table: str, version: TableVersion) -> StructType:
        return StructType.fromJson(self._manifest(table, version)["schema"])

    def _attempt_note(self, table: str, run_id: str, version_number: int | str) -> str:
        return f"{self.root}/{table}/_runs/run-{quote(run_id, safe='')}/{VERSION}={version_number}"

    def _new_folder(self, table: str, run_id: str) -> str:
        """Allocate the next version and return its path. Numbers of uncommitted writes are not reused."""
        version_number = self._latest_number(table) + 1
        self.files.write_text(f"{self.root}/{table}/_latest", f"{version_number}\n")
        self.files.write_text(self._attempt_note(table, run_id, version_number), "")
        return self.folder(table, version_number)

    def _mark(self, version_dir: str, action: str, run_id: str) -> None:
        self.files.write_text(
            f"{version_dir}/_{action}_BY_{quote(run_id, safe='')}", ""
        )
        log.info("wrote %s", version_dir)
