"""Streaming versions of the collectors, which process captures as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.clock import period_number
from sharesift.history.statements import STATEMENT_COLUMNS
from sharesift.operators.frames import keep_columns
from sharesift.operators.lineage import ensure_parallelism
from sharesift.operators.selection import first_per_key, last_per_key
from sharesift.pages.captures import CAPTURE_ORDER, filter_successful_captures
from sharesift.pages.companies import parse_details, parse_statements, statement_periods
from sharesift.pages.index_lists import read_figure_pages
from sharesift.run import RunContext
from sharesift.schemas import CAPTURES, LIST_FIGURES
from sharesift.screens.first_stage import VALUATION_ITEMS
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.streaming.sinks import (
    KeyedTable,
    build_partition_filter,
    append_batch,
    batch_run_id,
    drain,
)

FIGURE_ROWS = "arrived_figures"
FIGURE_PAGES = "arrived_figure_pages"
FIGURE_REJECTS = "arrived_figure_rejects"
JOINED_SNAPSHOTS = "arrived_snapshots"
BUFFERED_LIST_ROWS = "pairing_list_rows"
BUFFERED_COMPANY_PAGES = "pairing_company_pages"
LIVE_STATEMENTS = "live_statements"
STATEMENT_REJECTS = "live_statement_rejects"
PAGE_KEY = ["index_code", "fetched_at", "page_sha256"]
JOIN_WINDOW = timedelta(hours=3)
LIST_ROW_COLUMNS = (
    "capture_id AS list_capture_id",
    "row_idx",
    "ticker",
    "snapshot_ts",
    "market_cap_m",
)
COMPANY_PAGE_COLUMNS = (
    "capture_id AS company_capture_id",
    "ticker",
    "fetched_at",
    "sector",
    "price_p",
    "roce_pct",
)


def stream_index_figures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the rows of each figures page as it arrives, deduplicating redelivered pages.

    A page can be redelivered at any time, so processed pages are tracked in a table. Spark's
    ``dropDuplicates`` would keep them in executor state indefinitely.
    """
    run = RunContext(spark, data_dir, settings)

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        if run.store.has_run(FIGURE_PAGES, batch_run_id(batch_id)):
            return
        pages = filter_successful_captures(captures, run.site.figures_url, "index_code")
        pages = first_per_key(
            pages.withColumn("page_sha256", F.sha2("html", 256)),
            PAGE_KEY,
            CAPTURE_ORDER,
        )
        if run.store.exists(FIGURE_PAGES):
            min_fetched_at = captures.agg(F.min("fetched_at")).scalar()
            processed_pages = run.store.read(FIGURE_PAGES).where(
                F.col("fetched_at") >= min_fetched_at
            )
            pages = pages.join(processed_pages, PAGE_KEY, "left_anti")
        parsed = read_figure_pages(pages, run.site).materialized()
        rows = parsed.rows.select(
            "index_code",
            "snapshot_ts",
            "page_sha256",
            "row_idx",
            "ticker",
            "name",
            *LIST_FIGURES,
        )
        append_batch(run.store, FIGURE_ROWS, rows, batch_id)
        append_batch(run.store, FIGURE_REJECTS, parsed.rejects, batch_id)
        append_batch(run.store, FIGURE_PAGES, parsed.pages.select(PAGE_KEY), batch_id)

    drain(run.stream(CAPTURES), run.store, FIGURE_ROWS, process_batch)
    return run.store.read(FIGURE_ROWS)


def join_list_rows_to_pages(list_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each list row to every capture of its company page fetched within ``JOIN_WINDOW`` after it.

    The join key includes the time bucket of the list's timestamp, which spreads a hot ticker across
    tasks and limits comparisons to rows that are close in time.
    """
    snapshot_ts = F.col("snapshot_ts")
    fetched_at = F.col("fetched_at")
    bucketed_list_rows = list_rows.withColumn(
        "period", period_number(snapshot_ts, JOIN_WINDOW)
    )
    page_bucket = period_number(fetched_at, JOIN_WINDOW)
    bucketed_pages = pages.withColumn(
        "period", F.explode(F.array(page_bucket - 1, page_bucket))
    )
    return (
        bucketed_list_rows.join(bucketed_pages, ["ticker", "period"])
        .where(fetched_at.between(snapshot_ts, snapshot_ts + JOIN_WINDOW))
        .select(
            "list_capture_id",
            "row_idx",
            "company_capture_id",
            "ticker",
            snapshot_ts,
            "market_cap_m",
            "sector",
            "price_p",
            "roce_pct",
        )
    )


def stream_fundamentals_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build snapshots during a crawl by joining list rows to the company pages fetched after them.

    Either side can arrive at any time, so both are buffered in tables partitioned by day rather than
    in executor state. Each batch reads only the partitions that can contain matching rows.
    """
    run = RunContext(spark, data_dir, settings)
    store, site = run.store, run.site

    def buffer(
        table: str, rows: DataFrame, timestamp_col: str, batch_id: int
    ) -> DataFrame:
        dated_rows = rows.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "day": F.to_date(timestamp_col),
            }
        )
        append_batch(store, table, dated_rows, batch_id, split_by=["day"])
        return store.read_run(table, batch_run_id(batch_id))

    def read_candidates(table: str, rows: DataFrame, window_bound: Column) -> DataFrame:
        days = rows.select(F.explode(F.array("day", F.to_date(window_bound))))
        return store.read(table).where(build_partition_filter(days.toDF("day")))

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        lists = read_figure_pages(
            filter_successful_captures(captures, site.figures_url, "index_code"), site
        )
        pages = parse_details(
            ensure_parallelism(
                filter_successful_captures(captures, site.company_url, "ticker")
            ),
            site,
        )
        new_lists = buffer(
            BUFFERED_LIST_ROWS,
            lists.rows.selectExpr(*LIST_ROW_COLUMNS),
            "snapshot_ts",
            batch_id,
        )
        new_pages = buffer(
            BUFFERED_COMPANY_PAGES,
            pages.rows.selectExpr(*COMPANY_PAGE_COLUMNS),
            "fetched_at",
            batch_id,
        )
        candidate_pages = read_candidates(
            BUFFERED_COMPANY_PAGES, new_lists, F.col("snapshot_ts") + JOIN_WINDOW
        )
        candidate_lists = read_candidates(
            BUFFERED_LIST_ROWS, new_pages, F.col("fetched_at") - JOIN_WINDOW
        )
        old_lists = candidate_lists.where(F.col("batch_id") < batch_id)
        pairs = join_list_rows_to_pages(new_lists, candidate_pages).union(
            join_list_rows_to_pages(old_lists, new_pages)
        )
        append_batch(store, JOINED_SNAPSHOTS, pairs, batch_id)

    drain(run.stream(CAPTURES), store, JOINED_SNAPSHOTS, process_batch)
    return run.store.read(JOINED_SNAPSHOTS)


def stream_statement_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each company's statements from its latest usable page."""
    run = RunContext(spark, data_dir, settings)
    statements = KeyedTable(
        run.store, LIVE_STATEMENTS, ["ticker"], newest_by=CAPTURE_ORDER
    )

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        pages = ensure_parallelism(
            filter_successful_captures(captures, run.site.company_url, "ticker")
        )
        parsed = parse_statements(pages, run.site).materialized()
        append_batch(run.store, STATEMENT_REJECTS, parsed.rejects, batch_id)
        latest_pages = last_per_key(parsed.usable, ["ticker"], CAPTURE_ORDER)
        # A page without periods is stored as a tombstone row of nulls, so it still supersedes older pages.
        periods = statement_periods(latest_pages, keep_empty=True)
        statements.upsert(
            keep_columns(periods, [*STATEMENT_COLUMNS, *CAPTURE_ORDER]), batch_id
        )

    drain(run.stream(CAPTURES), run.store, LIVE_STATEMENTS, process_batch)
    current = statements.read().dropna(subset="period_pos")
    return current.select(
        "ticker",
        "period_pos",
        "capture_id",
        "fiscal_year",
        "reporting_date",
        *VALUATION_ITEMS,
    )
