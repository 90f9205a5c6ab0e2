"""Streaming jobs that update the latest snapshots and the shortlist as history rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.history.snapshots import RECENCY_ORDER
from sharesift.operators.frames import nullify_non_finite
from sharesift.run import RunContext
from sharesift.schemas import HISTORY
from sharesift.screens.first_stage import FACTORS, RANKS, shortlist
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.streaming.sinks import KeyedTable, append_batch, batch_run_id, drain

LATEST_SNAPSHOTS = "latest_snapshots"
SCREENED_SNAPSHOTS = "live_screen_snapshots"
LIVE_SHORTLIST = "live_shortlist"
SHORTLIST_HISTORY = "live_shortlist_history"


def aggregate_latest_snapshots(history: DataFrame) -> DataFrame:
    """Return each ticker's latest snapshot, row count and earliest timestamp.

    In a streaming query this keeps one state row per ticker and uses partial aggregation before
    the shuffle.
    """
    snapshot = F.struct(
        "seq", "snapshot_ts", "name", "sector", "market_cap_m", "roce_pct"
    )
    return (
        nullify_non_finite(history)
        .groupBy("ticker")
        .agg(
            F.max_by(snapshot, F.struct(*RECENCY_ORDER)).alias("latest"),
            F.count("*").alias("rows_seen"),
            F.min("snapshot_ts").alias("first_ts"),
        )
        .select("ticker", "latest.*", "rows_seen", "first_ts")
    )


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a table of each company's latest snapshot, so screens can avoid scanning the history."""
    run = RunContext(spark, data_dir, settings)
    latest = KeyedTable(run.store, LATEST_SNAPSHOTS, ["ticker"])
    history, start = run.follow(HISTORY)
    drain(
        aggregate_latest_snapshots(history),
        run.store,
        latest.name,
        latest.upsert,
        "update",
        start,
    )
    return latest.read()


def stream_screen_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-rank all companies and republish the shortlist after each micro-batch of snapshots."""
    run = RunContext(spark, data_dir, settings)
    latest = KeyedTable(run.store, SCREENED_SNAPSHOTS, ["ticker"])

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        latest.upsert(updates, batch_id)
        shortlisted = shortlist(latest.read(), run.statements, run.screen)
        shortlisted = shortlisted.select(
            "ticker", "list_pos", "snapshot_ts", *FACTORS, *RANKS
        )
        published = run.store.replace(
            LIVE_SHORTLIST, shortlisted, batch_run_id(batch_id), allow_empty=True
        )
        with_batch_id = published.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_batch(run.store, SHORTLIST_HISTORY, with_batch_id, batch_id)

    history, start = run.follow(HISTORY)
    drain(
        aggregate_latest_snapshots(history),
        run.store,
        LIVE_SHORTLIST,
        process_batch,
        "update",
        start,
    )
    return run.store.read(LIVE_SHORTLIST)
