"""Maintenance jobs for stored tables, and jobs that build derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.history.sketches import estimate_coverage, coverage_summaries
from sharesift.history.snapshots import (
    compacted,
    profile_versions,
    summarize_duplicate_appends,
)
from sharesift.history.statements import PERIOD_KEY, convert_cells, merge_statements
from sharesift.history.universe import apply_changes, diff_universes
from sharesift.operators.coercion import apply_inferred_types, profile_text_columns
from sharesift.operators.lineage import (
    materialize,
    materialize_and_measure,
    ensure_parallelism,
)
from sharesift.pages.index_lists import current_members, universe_from
from sharesift.plans.collect import company_statements
from sharesift.run import RunContext
from sharesift.schemas import HISTORY, STATEMENT_LINES, STATEMENTS, UNIVERSE
from sharesift.screens.first_stage import VALUATION_ITEMS
from sharesift.settings import DEFAULT_SETTINGS, Settings

UNIVERSE_CHANGES = "universe_changes"
INFERRED_STATEMENTS = "inferred_statements"
TYPED_STATEMENTS = "typed_statements"
BAD_CELLS = "bad_statement_cells"
PROFILE_VERSIONS = "profile_versions"
COVERAGE_SUMMARIES = "coverage_summaries"


def universe_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log and apply the additions, removals, moves and renames found in the current index member lists.

    Unlike a full refresh, this preserves the members of an index whose page cannot be read.
    """
    run = RunContext(spark, data_dir, settings)
    members = current_members(run.index_sources, run.captures, run.site)
    members = run.accept("members", members, "index_code")
    changes = diff_universes(run.universe, universe_from(members.rows), members.rejects)
    logged_changes = run.store.append(UNIVERSE_CHANGES, changes, run.run_id)
    write_id = f"{run.run_id}-changes"
    if not run.store.has_run(UNIVERSE, write_id):
        run.store.replace(
            UNIVERSE, apply_changes(run.universe, logged_changes), write_id
        )
    return logged_changes


def statement_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert statements from the current pages into the stored table, preserving all existing periods."""
    run = RunContext(spark, data_dir, settings)
    incoming = materialize(company_statements(spark, data_dir, run.settings))
    merged = merge_statements(incoming, run.statements)
    run.store.replace(STATEMENTS, merged, f"{run.run_id}-upsert", allow_empty=True)
    return merged.select(
        *PERIOD_KEY, "fiscal_year", "reporting_date", *VALUATION_ITEMS, "merge_action"
    )


def history_compaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rewrite the fundamentals history partitioned by month, dropping duplicate and superseded rows.

    Returns a summary of the duplicates for each retained row, computed independently of the rewrite.
    The table is replaced only if its input and output row counts reconcile with that summary.
    """
    run = RunContext(spark, data_dir, settings)
    history = run.history
    duplicate_summary, expected = materialize_and_measure(
        summarize_duplicate_appends(history),
        kept=F.count("*"),
        read=F.coalesce(F.sum("copies"), F.lit(0)),
    )

    def validate_row_counts(written: DataFrame) -> None:
        actual = {"kept": written.count(), "read": history.count()}
        if actual != expected:
            raise RuntimeError(
                f"compaction expected {expected} rows but found {actual}"
            )

    compacted_history = compacted(history).withColumn(
        "month_start", month_start(F.col("snapshot_ts"))
    )
    run.store.replace(
        HISTORY,
        compacted_history.hint("rebalance", "month_start"),
        f"{run.run_id}-compaction",
        allow_empty=True,
        split_by=["month_start"],
        check=validate_row_counts,
    )
    return duplicate_summary


def coerce_numeric(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cast statement columns that contain only numbers, save the result and return the column profile."""
    run = RunContext(spark, data_dir, settings)
    statements = ensure_parallelism(run.statements)
    profile = materialize(profile_text_columns(statements, list(STATEMENT_LINES)))
    run.save(INFERRED_STATEMENTS, apply_inferred_types(statements, profile))
    return profile


def typed_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the statements with parsed dates and numbers, and quarantine cells that fail to parse."""
    run = RunContext(spark, data_dir, settings)
    converted = materialize(convert_cells(run.table(STATEMENTS, checked=True)))
    run.save(BAD_CELLS, converted.select(*PERIOD_KEY, F.inline("bad")))
    return run.save(
        TYPED_STATEMENTS, converted.withColumn("bad_cells", F.size("bad")).drop("bad")
    )


def company_profile_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save every version of each ticker's name and sector with its validity interval (SCD Type 2)."""
    run = RunContext(spark, data_dir, settings)
    return run.save(PROFILE_VERSIONS, profile_versions(run.history))


def approx_ticker_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct companies collected per sector.

    Summaries are updated incrementally from rows appended since the last run, including late arrivals.
    """
    run = RunContext(spark, data_dir, settings)
    new_rows = run.history
    if run.store.exists(COVERAGE_SUMMARIES):
        last_seq = run.store.read(COVERAGE_SUMMARIES).agg(F.max("last_seq")).first()[0]
        new_rows = (
            new_rows if last_seq is None else new_rows.where(F.col("seq") > last_seq)
        )
    run.store.append(COVERAGE_SUMMARIES, coverage_summaries(new_rows), run.run_id)
    return estimate_coverage(run.store.read(COVERAGE_SUMMARIES))
