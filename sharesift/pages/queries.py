"""Entry points that read captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.pages import captures, companies, corpus, salvage
from sharesift.run import RunContext
from sharesift.schemas import RATING_LINES, QUARANTINED_PAGES
from sharesift.settings import DEFAULT_SETTINGS, Settings


def page_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every page that the jobs need, with its fetch attempts and its current capture."""
    run = RunContext(spark, data_dir, settings)
    return captures.look_up_pages(
        run.index_sources, run.universe, run.captures, run.site
    )


def refetch_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the queue of company and ratings pages that the crawler must refetch."""
    run = RunContext(spark, data_dir, settings)
    return run.save(
        "refetch_worklist",
        captures.find_pages_to_refetch(run.universe, run.captures, run.site),
    )


def html_table_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the table cells of all captures in long format, and report pages without tables as rejects."""
    run = RunContext(spark, data_dir, settings)
    has_no_table = F.isnull("table_idx")
    cells = corpus.extract_cells(run.captures.select("capture_id", "url", "html"))
    stored = run.save(
        "page_cells", cells.withColumn("url", F.when(has_no_table, F.col("url")))
    )
    run.reject(
        "cells",
        stored.where(has_no_table).withColumn("reason", F.lit("missing_table")),
        "capture_id",
    )
    return stored.where(~has_no_table).drop("url")


def html_table_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the main table of each current page as cleaned values with their headers."""
    run = RunContext(spark, data_dir, settings)
    return corpus.extract_main_table_records(run.captures, run.site)


def page_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save every company that a collector would reject, with the stage and rejection reason."""
    run = RunContext(spark, data_dir, settings)
    validation_results = corpus.validate_pages_by_stage(
        run.universe, run.captures, run.site
    )
    counts = F.count_if(F.isnull("reason")).alias("accepted"), F.count("reason").alias(
        "rejected"
    )
    run.report("quarantine_counts", validation_results.groupBy("stage").agg(*counts))
    return run.save("quarantine", validation_results.where(F.isnotnull("reason")))


def rejected_page_salvage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recover figures from rejected pages with moved tables or renamed labels, and save them for review."""
    run = RunContext(spark, data_dir, settings)
    return run.save(
        "salvaged_figures",
        salvage.salvage_figures(run.universe, run.captures, run.site),
    )


def set_aside_page_salvage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save figures recovered from previously quarantined pages for review, to fill gaps in the history."""
    run = RunContext(spark, data_dir, settings)
    return run.save(
        "salvaged_history",
        salvage.salvage_quarantined_pages(run.table(QUARANTINED_PAGES), run.site),
    )


def page_layout_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the position of each site's main table by day, to detect layout drift."""
    run = RunContext(spark, data_dir, settings)
    return corpus.detect_layout_drift(run.captures, run.site)


def statement_label_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List all statement labels on the company pages, flagging those not in the schema."""
    run = RunContext(spark, data_dir, settings)
    pages = companies.get_company_pages(run.universe, run.captures, run.site)
    return companies.extract_statement_labels(pages, run.site)


def all_statement_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all statement line items in long format, including those not in the schema."""
    run = RunContext(spark, data_dir, settings)
    return companies.extract_statement_items(
        companies.get_company_pages(run.universe, run.captures, run.site), run.site
    )


def all_company_figures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save all profile fields and key figures in long format, and report labels not in the schema."""
    run = RunContext(spark, data_dir, settings)
    pages = companies.get_company_pages(run.universe, run.captures, run.site)
    parse_result = companies.parse_all_figures(pages, run.site)
    figures = run.save(
        "company_figures", run.accept("all_figures", parse_result, "ticker").rows
    )
    undeclared = figures.where(F.isnull("column_name")).groupBy("block", "label_key")
    label_counts = undeclared.agg(
        F.min("label").alias("label"), F.count("*").alias("companies")
    )
    run.report("undeclared_labels", label_counts)
    return figures
