"""Backfill daily snapshots from the archive of captured pages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.urls import build_url
from sharesift.operators.frames import keep_columns, create_small_df, union_by_name
from sharesift.operators.selection import last_per_key
from sharesift.pages.captures import get_latest_pages_per_day, is_good
from sharesift.pages.companies import parse_details
from sharesift.pages.index_lists import read_figure_pages
from sharesift.plans.collect import LIST_COLUMNS, LIST_PLACE
from sharesift.run import RunContext
from sharesift.schemas import COMPANY_DETAILS
from sharesift.session import new_scratch_path
from sharesift.settings import DEFAULT_SITE, DEFAULT_SETTINGS, Settings, SiteConfig
from sharesift.sources.store import VERSION, TableStore

log = logging.getLogger(__name__)

DAILY_SNAPSHOTS = "daily_snapshots"
DAILY_REJECTS = "daily_rejects"
FINISHED_DAYS = "finished_days"
DAYS_PER_BATCH = 31


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    again: Collection[date] = (),
) -> DataFrame:
    """Backfill one snapshot run for each day in the archive, using only that day's pages.

    A completed day is skipped unless it is listed in ``again`` or has new captures. Days in the
    same batch share Spark jobs and are committed together. Archived pages are read once,
    regardless of the number of batches.
    """
    run = RunContext(spark, data_dir, settings)
    pending = _find_pending_days(run, again)
    captures = run.captures.withColumn("day", F.to_date("fetched_at"))
    if len(pending) > DAYS_PER_BATCH:
        captures = _partition_by_day(
            captures.where(is_good() & F.col("day").isin([day for day, _ in pending]))
        )
    for batch in batched(pending, DAYS_PER_BATCH):
        _backfill_days(run, captures, dict(batch))
    if not run.store.exists(FINISHED_DAYS):
        _backfill_days(run, captures, {})
    return read_daily_table(run.store, DAILY_SNAPSHOTS).select(
        "run_day",
        *LIST_PLACE,
        "ticker",
        "snapshot_ts",
        "market_cap_m",
        "sector",
        "price_p",
        "roce_pct",
    )


def read_daily_table(store: TableStore, table: str) -> DataFrame:
    """Read ``daily_snapshots`` or ``daily_rejects``, keeping each day's latest committed attempt."""
    latest_attempts = F.broadcast(_read_finished_days(store))
    return (
        store.read(table)
        .join(latest_attempts, ["run_day", "attempt"], "left_semi")
        .drop("attempt")
    )


def daily_snapshots(
    index_sources: DataFrame, captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshots and rejects for every ``run_day`` in the captures."""
    list_pages = get_latest_pages_per_day(
        captures, site.figures_url, "index_code", "run_day"
    )
    figures = read_figure_pages(
        list_pages.hint("merge").join(index_sources, "index_code"), site
    )
    company_pages = get_latest_pages_per_day(
        captures, site.company_url, "ticker", "run_day"
    )
    details = parse_details(
        company_pages.select("run_day", "ticker", "url", "html"), site
    )
    figures, details = figures.materialized(), details.materialized()

    join_keys = ["run_day", "ticker"]
    listings = figures.rows.select("run_day", *LIST_COLUMNS)
    missing_pages = (
        listings.select(join_keys)
        .distinct()
        .join(details.pages, join_keys, "left_anti")
        .withColumns(
            {
                "url": build_url(site.company_url, F.col("ticker")),
                "reason": F.lit("missing_page"),
            }
        )
    )
    rejects = union_by_name(
        df.select("run_day", "url", "reason")
        for df in (figures.rejects, details.rejects, missing_pages)
    )
    snapshots = listings.join(details.rows, join_keys)
    return keep_columns(snapshots, [*listings.columns, *COMPANY_DETAILS]), rejects


def _find_pending_days(
    run: RunContext, again: Collection[date]
) -> list[tuple[date, int]]:
    """Return the days that need backfilling, each with its capture count."""
    days = run.captures.groupBy(F.to_date("fetched_at").alias("run_day")).agg(
        F.count("*").alias("captures")
    )
    if run.store.exists(FINISHED_DAYS):
        finished_days = _read_finished_days(run.store).where(
            ~F.col("run_day").isin(list(again))
        )
        days = days.join(finished_days, days.columns, "left_anti")
    return sorted(days.collect())


def _partition_by_day(captures: DataFrame) -> DataFrame:
    """Write a scratch copy partitioned by day and read it back.

    Parquet predicate pushdown does not apply to timestamps without a time zone, so this relies
    on partition pruning instead.
    """
    spark = captures.sparkSession
    scratch_path = new_scratch_path(spark, "captures-by-day")
    captures.hint("rebalance", "day").write.parquet(scratch_path, partitionBy="day")
    return spark.read.schema(captures.schema).parquet(scratch_path)


def _backfill_days(
    run: RunContext, captures: DataFrame, days: Mapping[date, int]
) -> None:
    """Write the days under a new attempt ID, which is committed once recorded in ``finished_days``."""
    log.info("backfilling %s", ", ".join(map(str, days)))
    captures = captures.where(F.col("day").isin(list(days))).drop("day")
    snapshots, rejects = daily_snapshots(run.index_sources, captures, run.site)
    finished_days = create_small_df(
        captures.sparkSession, "run_day date, captures bigint", days.items()
    )
    attempt_id = uuid.uuid4().hex
    for table, df, partition_columns in (
        (DAILY_SNAPSHOTS, snapshots.hint("rebalance", "run_day"), ["run_day"]),
        (DAILY_REJECTS, rejects.hint("rebalance", "run_day"), ["run_day"]),
        (FINISHED_DAYS, finished_days, []),
    ):
        run.store.append(
            table,
            df.withColumn("attempt", F.lit(attempt_id)),
            attempt_id,
            split_by=partition_columns,
        )


def _read_finished_days(store: TableStore) -> DataFrame:
    return last_per_key(
        store.read(FINISHED_DAYS, with_version=True), ["run_day"], [VERSION]
    )
