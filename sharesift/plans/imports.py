"""Ingest external files into the store. Most of these jobs read the files from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.urls import classify_page_url
from sharesift.operators.coercion import detect_schema_changes, union_batches
from sharesift.operators.frames import create_small_df
from sharesift.operators.lineage import materialize, ensure_parallelism
from sharesift.operators.selection import first_per_key
from sharesift.run import RunContext
from sharesift.schemas import SAVED_PAGES, SAVED_REPORTS, SCREEN_HISTORY
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.sources.files import HadoopFileSystem
from sharesift.sources.html import with_tables
from sharesift.sources.old_reports import (
    to_history_columns,
    parse_reports,
    read_report_files,
)
from sharesift.sources.page_folder import read_page_folder
from sharesift.sources.store import TableStore

MERGED_BATCHES = "united_batches"
IMPORTED_REPORTS = "imported_reports"


def ingest_page_folder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append a folder's pages to the ``saved_pages`` table, and return metadata for all stored pages.

    Pages already stored with the same URL and HTML are skipped.
    """
    run = RunContext(spark, data_dir, settings)
    html_hash = F.sha2("html", 256).alias("html_sha256")
    pages = read_page_folder(spark, data_dir)
    if run.store.exists(SAVED_PAGES):
        existing = run.store.read(SAVED_PAGES).select("url", html_hash)
        pages = (
            pages.select("*", html_hash)
            .join(existing, existing.columns, "left_anti")
            .select("url", "html")
        )
    run.store.append(SAVED_PAGES, pages, run.run_id)
    page_metadata = run.store.read(SAVED_PAGES).select(
        "url",
        classify_page_url(run.site, F.col("url")).alias("kind"),
        F.octet_length("html").cast("bigint").alias("html_bytes"),
        html_hash,
        "html",
    )
    table_count = F.coalesce(F.array_size("tables"), F.lit(0))
    page_summary = with_tables(page_metadata, positions=()).withColumn(
        "table_count", table_count
    )
    return page_summary.drop("tables")


def unite_snapshot_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union a folder's Parquet batches and save them as one table, reconciling schema differences.

    ``batch_no`` numbers the batches from 1, ordered by name.
    """
    run = RunContext(spark, data_dir, settings)
    paths = sorted(HadoopFileSystem(spark, data_dir).glob(f"{data_dir}/[^_.]*"))
    if not paths:
        raise FileNotFoundError(f"no batches in {data_dir}")
    batches = {
        batch_no: spark.read.parquet(path) for batch_no, path in enumerate(paths, 1)
    }
    report_schema = "batch_no int, column_name string, change string, old_type string, new_type string"
    run.report(
        "batch_column_changes",
        create_small_df(spark, report_schema, detect_schema_changes(batches)).coalesce(
            1
        ),
    )
    return run.save(MERGED_BATCHES, union_batches(batches, "batch_no"))


def import_old_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the screen reports under a folder to the screen history, skipping those already imported.

    Reports are deduplicated by their field values, so a renamed copy is not reloaded. Any invalid
    record causes the entire report to be rejected. Returns the rows added by this run.
    """
    return _import_reports(
        RunContext(spark, data_dir, settings), read_report_files(spark, data_dir)
    )


def import_saved_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``import_old_reports``, but for the files in the ``saved_reports`` input table."""
    run = RunContext(spark, data_dir, settings)
    return _import_reports(run, run.table(SAVED_REPORTS))


def validate_and_deduplicate_reports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse report files and return the valid and invalid reports.

    Valid reports are deduplicated by content hash, keeping the lowest ``file_id``.
    """
    reports = materialize(parse_reports(ensure_parallelism(files)))
    valid_reports = first_per_key(
        reports.where(F.isnull("reason")), ["report_sha256"], ["file_id"]
    )
    return valid_reports, reports.where(F.isnotnull("reason"))


def _import_reports(run: RunContext, files: DataFrame) -> DataFrame:
    new_reports, invalid_reports = validate_and_deduplicate_reports(files)
    run.reject(
        "old_reports",
        invalid_reports.withColumn("url", F.col("file_id").cast("string")),
        "report_sha256",
    )
    if run.store.exists(IMPORTED_REPORTS):
        new_reports = new_reports.join(
            run.store.read(IMPORTED_REPORTS), "report_sha256", "left_anti"
        )
    records = new_reports.select("report_sha256", F.explode("records").alias("record"))
    history_records = records.select(
        "report_sha256", *to_history_columns(F.col("record"))
    )
    imported = run.store.append(IMPORTED_REPORTS, history_records, run.run_id)
    _copy_imports_to_history(run.store)
    return imported


def _copy_imports_to_history(store: TableStore) -> None:
    """Append imported reports to the screen history.

    This also completes any earlier import that was interrupted between its two writes.
    """
    for version in store.live_versions(IMPORTED_REPORTS):
        records = store.read_run(IMPORTED_REPORTS, version.run_id).drop("report_sha256")
        store.append(SCREEN_HISTORY, records, f"{version.run_id}-import")
