"""Per-run job context for reading tables, writing results and reporting metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.pages.tables import ParseResult
from sharesift.session import new_scratch_path
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.sources.inputs import InputReader, create_file_stream_reader
from sharesift.sources.sql_store import SqlStore
from sharesift.sources.store import TableStore

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50


class RunContext:
    """Provides a job's inputs, table store and settings.

    Jobs never write to the input directory. Stored tables take precedence over input tables,
    which is how jobs pass data to downstream jobs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.run_id = settings.run_id or uuid.uuid4().hex
        self.inputs = InputReader(spark, data_dir)
        root = settings.store or new_scratch_path(spark, "trial-store")
        database = settings.database
        use_database = database and database.holds_tables
        self.store = (
            SqlStore(spark, root, database) if use_database else TableStore(spark, root)
        )
        self.settings = replace(settings, store=self.store.root, run_id=self.run_id)
        self.site = settings.site
        self.screen = settings.screen

    def table(self, name: str, checked: bool = False) -> DataFrame:
        """Read a declared table from the store, falling back to the inputs (see ``InputReader.read_checked``)."""
        if self.store.exists(name):
            return self.store.read(name)
        return self.inputs.read_checked(name) if checked else self.inputs.read(name)

    def stream(self, name: str) -> DataFrame:
        """Read a declared input table as a stream."""
        return self.inputs.stream(name, self.settings.files_per_batch)

    def follow(self, name: str) -> tuple[DataFrame, int]:
        """Return the streaming equivalent of ``table`` and its base version (0 for an input table).

        A new base version means the table was replaced, so the stream must restart from the beginning.
        """
        if not self.store.exists(name):
            return self.stream(name), 0
        version_numbers = [version.number for version in self.store.live_versions(name)]
        if not version_numbers:
            raise ValueError(f"{name} is in a database, and only files can be streamed")
        path_glob = self.store.folder(
            name, f"{{{','.join(map(str, version_numbers))}}}"
        )
        reader = create_file_stream_reader(
            self.store.spark, name, self.settings.files_per_batch
        )
        return (
            reader.option("recursiveFileLookup", True).parquet(path_glob),
            version_numbers[0],
        )

    @property
    def index_sources(self) -> DataFrame:
        """The index lists to collect."""
        return self.table(schemas.INDEX_SOURCES)

    @property
    def captures(self) -> DataFrame:
        """Page captures, one row per crawler request."""
        return self.table(schemas.CAPTURES)

    @property
    def universe(self) -> DataFrame:
        """The companies to collect, one row per ticker."""
        return self.table(schemas.UNIVERSE)

    @property
    def history(self) -> DataFrame:
        """Fundamentals history, one row per company, index list and run."""
        return self.table(schemas.HISTORY)

    @property
    def statements(self) -> DataFrame:
        """Statement line items as raw strings, one row per company and period."""
        return self.table(schemas.STATEMENTS)

    @property
    def ratings(self) -> DataFrame:
        """Analyst rating counts recorded by previous runs."""
        return self.table(schemas.RATINGS)

    def adopt(self, name: str) -> None:
        """Seed a missing store table from the input table, if there is one, so jobs can append to it."""
        if not self.store.exists(name) and self.inputs.has(name):
            self.store.replace(
                name, self.inputs.read_checked(name), "input-copy", allow_empty=True
            )

    def save(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a result table with ``rows``, which may be empty, and return the stored table."""
        return self.store.replace(
            name, rows, self.run_id, allow_empty=True, split_by=split_by
        )

    def report(self, name: str, metrics: DataFrame) -> None:
        """Save run metrics and log the first ``MAX_LOGGED_ROWS`` rows."""
        stored = self.save(name, metrics)
        if log.isEnabledFor(logging.INFO):
            for row in stored.take(MAX_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())

    def accept(self, stage: str, parse_result: ParseResult, key: str) -> ParseResult:
        """Materialize a stage's result to avoid reparsing, and record rejects without blocking valid pages."""
        parse_result = parse_result.materialized()
        self.reject(stage, parse_result.rejects, key)
        return parse_result

    def reject(self, stage: str, rejects: DataFrame, key: str) -> None:
        """Append a stage's skipped pages to the rejects table and log the count."""
        reject_records = rejects.select(
            F.lit(self.run_id).alias("run_id"),
            F.lit(stage).alias("stage"),
            F.col(key).cast("string").alias("page_key"),
            "url",
            "reason",
        )
        observation = Observation()
        observed = reject_records.observe(observation, F.count("*").alias("pages"))
        self.store.append(
            schemas.REJECTS, observed, f"{self.run_id}-{stage}", rewrite=True
        )
        log.info(
            "%s skipped %d pages; see the table %s",
            stage,
            observation.get["pages"],
            schemas.REJECTS,
        )
