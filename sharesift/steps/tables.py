"""Pipeline steps that read, project, filter, join and write the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.clock import epoch_nanos
from sharesift.history.snapshots import latest_snapshots, latest_snapshot_date
from sharesift.history.statements import (
    deduplicate_periods,
    get_latest_statements,
    drop_empty_statements,
)
from sharesift.operators import frames
from sharesift.plans.database import HISTORY_COLUMNS
from sharesift.run import RunContext
from sharesift.screens.first_stage import market_ranking
from sharesift.screens.summaries import join_company_tables
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.sources.tsv import read_tsv, write_tsv


def table_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the full statements table after validating its files against the declared schema."""
    return RunContext(spark, data_dir, settings).table(schemas.STATEMENTS, checked=True)


def table_replace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the stored statements with a deduplicated copy."""
    run = RunContext(spark, data_dir, settings)
    run.adopt(schemas.STATEMENTS)
    return run.store.replace(
        schemas.STATEMENTS,
        deduplicate_periods(run.statements),
        f"{run.run_id}-distinct",
    )


def table_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the universe to its history table, with the latest snapshot date as ``as_of``."""
    run = RunContext(spark, data_dir, settings)
    dated_universe = run.universe.withColumn("as_of", latest_snapshot_date(run.history))
    run.store.append("universe_history", dated_universe, run.run_id)
    return run.store.read("universe_history")


def tsv_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the full market ranking as TSV files and read them back."""
    run = RunContext(spark, data_dir, settings)
    ranking = frames.move_columns_first(
        market_ranking(run.history, run.statements, run.screen), "list_pos"
    )
    output_dir = run.store.replace_files(
        "ranking_report", lambda path: write_tsv(ranking, path), run.run_id
    )
    return read_tsv(spark, output_dir, ranking.schema)


def select_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the history columns that are exported to a SQL database."""
    history = RunContext(spark, data_dir, settings).history
    return frames.nullify_non_finite(frames.keep_columns(history, HISTORY_COLUMNS))


def drop_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest snapshots without the columns that reports omit."""
    latest = latest_snapshots(RunContext(spark, data_dir, settings).history)
    return frames.remove_columns(latest, ["seq", "index_pe"])


def rename_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rename the rating history columns to the labels used on the ratings pages."""
    labels = {"ticker": schemas.TICKER_HEADER, **schemas.RATING_LINES}
    return frames.relabel(RunContext(spark, data_dir, settings).ratings, labels)


def move_column_first(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rating history with ``ticker`` as the first column."""
    return frames.move_columns_first(
        RunContext(spark, data_dir, settings).ratings, "ticker"
    )


def drop_empty_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop statements in which every line item is missing."""
    return drop_empty_statements(RunContext(spark, data_dir, settings).statements)


def stamps_as_nanos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each snapshot timestamp with its value in epoch nanoseconds, as stored in reports."""
    timestamps = RunContext(spark, data_dir, settings).history.select(
        "seq", "snapshot_ts"
    )
    return timestamps.withColumn("stamp_ns", epoch_nanos(F.col("snapshot_ts")))


def latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full row of each company's latest snapshot."""
    return latest_snapshots(RunContext(spark, data_dir, settings).history)


def latest_statement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full row of each company's latest statement."""
    return get_latest_statements(RunContext(spark, data_dir, settings).statements)


def join_on_ticker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inner join the latest snapshots and statements on ticker, dropping companies that lack either."""
    run = RunContext(spark, data_dir, settings)
    return latest_snapshots(run.history).join(
        get_latest_statements(run.statements), "ticker"
    )


def join_with_suffixes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join the universe, snapshots and statements, suffixing the universe and snapshot name columns."""
    run = RunContext(spark, data_dir, settings)
    return join_company_tables(run.universe, run.history, run.statements)
