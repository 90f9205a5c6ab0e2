"""Cell extraction, layout drift detection and validation across all captured pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.text import clean_cell, key_of, label_key
from sharesift.functions.urls import classify_page_url
from sharesift.operators.lineage import materialize, ensure_parallelism
from sharesift.operators.selection import last_per_key
from sharesift.pages import tables
from sharesift.pages.captures import CAPTURE_ORDER, is_good, join_latest_pages
from sharesift.pages.companies import (
    get_company_pages,
    details_reason,
    statements_reason,
)
from sharesift.pages.ratings import ratings_reason
from sharesift.settings import DEFAULT_SITE, SiteConfig
from sharesift.sources.html import with_packed_tables, with_tables

CELL_CHUNK_SIZE = 10_000
# For each page kind, a label that appears only in its main table.
ANCHOR_LABELS = {
    "members": schemas.TICKER_HEADER,
    "figures": schemas.TICKER_HEADER,
    "company": schemas.STATEMENT_LINES["reporting_date"],
    "ratings": schemas.RATING_PERIODS["now"],
}


def extract_cells(pages: DataFrame) -> DataFrame:
    """Explode all tables into one row per occupied position, with its indices, ``is_header`` and ``text``.

    A spanning cell is repeated at each position it covers, in chunks so that any width is supported.
    A page without tables yields one row of nulls; pages with null HTML are dropped.
    """
    key_columns = pages.drop("html").columns
    start, width = F.col("start"), F.col("width")
    chunk_starts = F.sequence(start, start + width - 1, F.lit(CELL_CHUNK_SIZE))
    chunk_positions = F.sequence(
        "piece", F.least(F.col("piece") + CELL_CHUNK_SIZE, start + width) - 1
    )
    cell_offsets = F.aggregate(
        "widths",
        F.array(F.lit(0).cast("bigint")),
        lambda acc, cell_width: F.array_append(acc, F.element_at(acc, -1) + cell_width),
    )
    return (
        with_packed_tables(ensure_parallelism(pages.where(F.col("html").isNotNull())))
        .select(*key_columns, F.posexplode_outer("tables").alias("table_idx", "rows"))
        .select(*key_columns, "table_idx", F.inline_outer("rows"))
        .withColumn("starts", cell_offsets)
        .select("*", F.posexplode_outer("cells").alias("cell", "text"))
        .where(F.col("text").isNotNull() | F.col("table_idx").isNull())
        .withColumns(
            {"start": F.get("starts", "cell"), "width": F.get("widths", "cell")}
        )
        .withColumn("piece", F.explode_outer(chunk_starts))
        .withColumn(
            "place", F.explode_outer(F.when(F.isnotnull("piece"), chunk_positions))
        )
        .withColumn("col_idx", F.coalesce("place", "cell").cast("int"))
        .withColumn("text", F.nullif("text", F.lit("")))
        .select(*key_columns, "table_idx", "row_idx", "col_idx", "is_header", "text")
    )


def extract_main_table_records(
    captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Extract the main table of each current page as one cleaned value per body row and header.

    Labels are not validated, so this shows what a collector would read from a page whose layout changed.
    """
    positions = _main_table_positions(site)
    pages = last_per_key(
        _classify_successful_captures(captures, site), ["url"], CAPTURE_ORDER
    )
    table = F.get("tables", _value_for_page_kind(positions))
    return (
        with_tables(pages.select("url", "kind", "html"), set(positions.values()))
        .select(
            "url",
            tables.header(table).alias("headers"),
            tables.body_rows(table).alias("rows"),
        )
        .select("url", "headers", F.inline("rows"))
        .select(
            "url",
            "row_idx",
            "cells",
            F.posexplode("headers").alias("col_idx", "header"),
        )
        .select(
            "url",
            "row_idx",
            "col_idx",
            F.nullif("header", F.lit("")).alias("header"),
            clean_cell(F.get("cells", "col_idx")).alias("cell_value"),
        )
    )


def detect_layout_drift(
    captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count captures by day, page kind and position of the main table (-1 if not found)."""
    pages = _classify_successful_captures(captures, site).select(
        F.to_date("fetched_at").alias("fetch_day"),
        "kind",
        _value_for_page_kind(
            {kind: key_of(anchor) for kind, anchor in ANCHOR_LABELS.items()}
        ).alias("anchor"),
        "html",
    )
    has_anchor = F.transform(
        "tables",
        lambda table: F.exists(
            table,
            lambda row: F.exists(
                row.cells, lambda cell: label_key(cell) == F.col("anchor")
            ),
        ),
    )
    found_idx = F.coalesce(F.array_position(has_anchor, True).cast("int"), F.lit(0)) - 1
    daily_total = F.sum("captures").over(Window.partitionBy("fetch_day", "kind"))
    return (
        with_tables(ensure_parallelism(pages))
        .groupBy("fetch_day", "kind", found_idx.alias("found_idx"))
        .agg(F.count("*").alias("captures"))
        .withColumn("day_share", F.col("captures") / daily_total)
        .withColumn(
            "as_expected",
            F.col("found_idx") == _value_for_page_kind(_main_table_positions(site)),
        )
    )


def validate_pages_by_stage(
    universe: DataFrame, captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per company and collector stage, with the rejection reason or null if valid."""
    company_tables = {site.profile_table, site.key_figures_table, site.statement_table}
    companies = with_tables(get_company_pages(universe, captures, site), company_tables)
    ratings = join_latest_pages(
        universe.select("ticker"), captures, site.ratings_url, "ticker"
    )
    company_results = _explode_stage_reasons(
        companies, details=details_reason(site), statements=statements_reason(site)
    )
    ratings_results = _explode_stage_reasons(
        with_tables(ratings, {site.ratings_table}), ratings=ratings_reason(site)
    )
    return materialize(company_results).unionByName(materialize(ratings_results))


def _explode_stage_reasons(parsed: DataFrame, **reasons: Column) -> DataFrame:
    stage_structs = (
        F.struct(F.lit(stage).alias("stage"), "url", reason.alias("reason"))
        for stage, reason in reasons.items()
    )
    return parsed.select("ticker", F.inline(F.array(*stage_structs)))


def _classify_successful_captures(captures: DataFrame, site: SiteConfig) -> DataFrame:
    classified = captures.where(is_good()).withColumn(
        "kind", classify_page_url(site, F.col("url"))
    )
    return classified.where(F.col("kind") != "other")


def _main_table_positions(site: SiteConfig) -> dict[str, int]:
    return {
        "members": site.list_table,
        "figures": site.list_table,
        "company": site.statement_table,
        "ratings": site.ratings_table,
    }


def _value_for_page_kind(values_by_kind: Mapping[str, int | str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, value)
            for kind, value in values_by_kind.items()
        )
    )
