"""Streaming crawler monitoring: fetch health metrics and retry sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharesift.functions.clock import period_number, period_start
from sharesift.functions.urls import classify_page_url
from sharesift.operators.lineage import materialize, materialize_and_count
from sharesift.operators.sequences import Sequences, previous, running_sum
from sharesift.pages.captures import CAPTURE_ORDER, is_good
from sharesift.run import RunContext
from sharesift.schemas import CAPTURES
from sharesift.settings import DEFAULT_SITE, DEFAULT_SETTINGS, Settings, SiteConfig
from sharesift.streaming.sinks import KeyedTable, drain

FETCH_HEALTH = "fetch_health"
FETCH_SESSIONS = "fetch_sessions"
MIN_ATTEMPTS_FOR_ALERT = 5
SESSION_GAP = timedelta(seconds=120)
URL_DAY = ("url", "day")


def compute_hourly_health(
    captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count request outcomes by hour and page type, with an alert flag when most requests failed."""
    attempts = F.col("attempts")
    successes = F.col("good")
    return (
        captures.groupBy(
            period_start(F.col("fetched_at"), timedelta(hours=1)).alias("hour_start"),
            classify_page_url(site, F.col("url")).alias("kind"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_good()).alias("good"),
            F.count_if(F.isnull("http_status")).alias("no_response"),
            F.count_if(F.col("http_status") == 429).alias("throttled"),
        )
        .withColumns(
            {
                "other_failures": attempts
                - successes
                - F.col("no_response")
                - F.col("throttled"),
                "failure_share": (attempts - successes) / attempts,
                "alert": (attempts >= MIN_ATTEMPTS_FOR_ALERT)
                & (2 * successes < attempts),
            }
        )
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain hourly counts of timeouts, throttling and other crawl failures."""
    run = RunContext(spark, data_dir, settings)
    health = KeyedTable(run.store, FETCH_HEALTH, ["hour_start", "kind"])
    counts = compute_hourly_health(run.stream(CAPTURES), run.site)
    drain(counts, run.store, health.name, health.upsert, "update")
    return health.read()


def build_partial_sessions(captures: DataFrame) -> DataFrame:
    """Pre-aggregate each URL's captures into partial sessions, using time buckets of ``SESSION_GAP``.

    This yields at most one row per URL and bucket, regardless of the number of requests.
    """
    requests = captures.select(
        "url",
        period_number(F.col("fetched_at"), SESSION_GAP).alias("piece"),
        F.col("fetched_at").alias("started_at"),
        F.struct(*CAPTURE_ORDER, is_good().alias("is_good")).alias("last"),
        F.lit(1).alias("attempts"),
        (~is_good()).cast("int").alias("failures"),
    )
    return _aggregate_sessions(requests, ["url"]).withColumn(
        "day", F.to_date("started_at")
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``SESSION_GAP`` apart, per URL and day."""
    window = Window.partitionBy(*URL_DAY).orderBy("started_at")
    max_previous_end = F.max("last.fetched_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "follows_gap", F.col("started_at") > max_previous_end + SESSION_GAP
    )
    return _aggregate_sessions(
        flagged.withColumn("piece", F.count_if("follows_gap").over(window)), URL_DAY
    )


def merge_sessions_across_midnight(daily_sessions: DataFrame) -> DataFrame:
    """Merge sessions that span midnight. Only sessions near a day boundary are compared."""
    started_at = F.col("started_at")
    ended_at = F.col("last.fetched_at")
    day = F.col("day")
    near_midnight = (F.to_date(started_at - SESSION_GAP) < day) | (
        F.to_date(ended_at + SESSION_GAP) > day
    )
    candidates, row_count = materialize_and_count(daily_sessions.where(near_midnight))
    sequences = Sequences.fit(candidates, "url", ["started_at"], row_count)
    follows_gap = F.when(started_at > F.col("busy_until") + SESSION_GAP, 1).otherwise(0)
    numbered = sequences.scan(
        sequences.scan(candidates, busy_until=previous(ended_at)),
        piece=running_sum(follows_gap),
    )
    return (
        daily_sessions.where(~near_midnight)
        .drop("day")
        .unionByName(_aggregate_sessions(numbered, ["url"]))
    )


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each URL's requests and return the retry sessions that had failures.

    All sessions are stored, since a late capture can add a failure to one or merge two of them. They
    are keyed by URL and day, so a batch reads and rewrites only the affected day partitions, and no
    task gets more than one day of a hot URL.
    """
    run = RunContext(spark, data_dir, settings)
    sessions = KeyedTable(run.store, FETCH_SESSIONS, URL_DAY, split_by=["day"])

    def process_batch(captures: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(build_partial_sessions(captures))
        partial_sessions = sessions.with_stored(
            new_sessions, new_sessions.select(*URL_DAY)
        )
        sessions.upsert(merge_sessions(partial_sessions), batch_id)

    drain(run.stream(CAPTURES), run.store, sessions.name, process_batch)
    return (
        merge_sessions_across_midnight(sessions.read())
        .where(F.col("failures") > 0)
        .select(
            "url",
            "started_at",
            F.col("last.fetched_at").alias("ended_at"),
            "attempts",
            "failures",
            F.col("last.is_good").alias("recovered"),
        )
    )


def _aggregate_sessions(partial_sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        partial_sessions.groupBy(*keys, "piece")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last").alias("last"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
        )
        .drop("piece")
    )
