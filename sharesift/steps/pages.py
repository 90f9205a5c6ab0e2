"""Pipeline steps from building the crawl work list to parsing the captured pages into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.text import clean_cell, present
from sharesift.history.snapshots import latest_snapshots
from sharesift.operators.frames import move_columns_first, union_with_tag
from sharesift.operators.ranking import Ranking
from sharesift.pages import captures, companies, corpus, index_lists, ratings, tables
from sharesift.pages.tables import ParseResult
from sharesift.run import RunContext
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.sources.html import with_tables

# This column of a figures list holds only a link.
LINK_COLUMN = 6


def key_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each ticker its position in the collectors' crawl queue, in ticker order."""
    tickers = RunContext(spark, data_dir, settings).universe.select("ticker")
    return Ranking.of(tickers).number("queue_pos", ["ticker"]).ordered_by("queue_pos")


def url_from_template(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the company and ratings URLs for every ticker in the universe."""
    run = RunContext(spark, data_dir, settings)
    return captures.build_page_urls(
        run.universe, "ticker", ["company", "ratings"], run.site
    )


def clean_cell_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each distinct cell text that cleaning changes, with its count across all captures."""
    cells = corpus.extract_cells(
        RunContext(spark, data_dir, settings).captures.select("html")
    )
    text_counts = cells.groupBy("text").agg(F.count("*").alias("cells"))
    cleaned = text_counts.withColumn("cell_value", clean_cell(F.col("text")))
    return cleaned.where(~F.col("cell_value").eqNullSafe(F.col("text")))


def tag_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every row of the current member lists, tagged with its source index."""
    members = _load_members(RunContext(spark, data_dir, settings))
    return members.select("source_id", "row_idx", "ticker", "name", "index_name")


def dedupe_by_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the member lists by ticker, without modifying the stored universe."""
    return index_lists.universe_from(
        _load_members(RunContext(spark, data_dir, settings))
    )


def stamp_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the snapshot timestamp assigned to each row of the current figures lists."""
    figures = _load_figures(RunContext(spark, data_dir, settings))
    return figures.select("source_id", "row_idx", "ticker", "snapshot_ts")


def union_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the companies from all member lists and figures lists, keeping duplicates."""
    run = RunContext(spark, data_dir, settings)
    combined = union_with_tag(
        {"members": _load_members(run), "figures": _load_figures(run)}, "kind"
    )
    return combined.select("kind", "source_id", "row_idx", "ticker", "name")


def union_ragged(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the universe, the figures lists and the latest snapshots, whose schemas differ."""
    run = RunContext(spark, data_dir, settings)
    sources = {
        "universe": run.universe,
        "figures": _load_figures(run).select("snapshot_ts", "ticker", "market_cap_m"),
        "history": latest_snapshots(run.history).select(
            "sector", "name", "ticker", "snapshot_ts"
        ),
    }
    return union_with_tag(sources, "source")


def drop_column_at(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the current figures lists by position instead of by header, dropping the link column."""
    run = RunContext(spark, data_dir, settings)
    pages = captures.get_latest_pages(run.captures, run.site.figures_url, "index_code")
    rows = _extract_body_rows(pages, "index_code", run.site.list_table)
    data_cells = F.filter("cells", lambda _, position: position != LINK_COLUMN)
    cells = F.posexplode(F.transform(data_cells, clean_cell)).alias("col_idx", "text")
    return rows.select("index_code", "row_idx", cells)


def select_column_block(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each company's key figures into the left and right blocks of label-value pairs."""
    run = RunContext(spark, data_dir, settings)
    blocks = {
        "left": companies.LEFT_LABEL_COLUMN,
        "right": companies.RIGHT_LABEL_COLUMN,
    }
    pairs = (
        F.struct(
            F.lit(block),
            present(F.get("cells", label_idx)),
            present(F.get("cells", label_idx + 1)),
        )
        for block, label_idx in blocks.items()
    )
    rows = _extract_body_rows(
        _load_company_pages(run), "ticker", run.site.key_figures_table
    )
    return rows.select(
        "ticker", "row_idx", F.inline(F.array(*pairs)).alias("block", "label", "text")
    )


def pivot_key_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the label-value pairs of each company's profile into one row."""
    return _load_details(RunContext(spark, data_dir, settings)).rows.select(
        "ticker", *schemas.PROFILE
    )


def pivot_paired_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each company's two blocks of key figures into one row."""
    details = _load_details(RunContext(spark, data_dir, settings)).rows
    return details.select("ticker", *schemas.LEFT_BLOCK, *schemas.RIGHT_BLOCK)


def transpose_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Transpose each company's statement table into one row per period, without storing the result."""
    run = RunContext(spark, data_dir, settings)
    periods = companies.parse_statements(_load_company_pages(run), run.site).rows
    return move_columns_first(periods.drop("url"), "ticker")


def pivot_current_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the current period of each ratings table into one row, for companies in the universe."""
    run = RunContext(spark, data_dir, settings)
    pages = captures.join_latest_pages(
        run.universe, run.captures, run.site.ratings_url, "ticker"
    )
    return ratings.read_ratings(pages, run.site).rows.select(
        "ticker", *schemas.RATING_LINES
    )


def _load_members(run: RunContext) -> DataFrame:
    return index_lists.current_members(run.index_sources, run.captures, run.site).rows


def _load_figures(run: RunContext) -> DataFrame:
    return index_lists.current_figures(run.index_sources, run.captures, run.site).rows


def _load_company_pages(run: RunContext) -> DataFrame:
    return companies.get_company_pages(run.universe, run.captures, run.site)


def _load_details(run: RunContext) -> ParseResult:
    return companies.parse_details(_load_company_pages(run), run.site)


def _extract_body_rows(pages: DataFrame, key_col: str, table_idx: int) -> DataFrame:
    return with_tables(pages, {table_idx}).select(
        key_col, F.inline(tables.body_rows(tables.table_at(table_idx)))
    )
