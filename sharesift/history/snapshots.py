"""Transformations on the append-only fundamentals history.

The history contains late-arriving rows, duplicates and corrections, so ordering is always explicit:
by ``snapshot_ts``, then ``seq``. NaN and infinity are treated as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.operators.frames import nullify_non_finite
from sharesift.operators.selection import last_per_key
from sharesift.operators.sequences import Sequences, following, previous, running_sum

RECENCY_ORDER = ("snapshot_ts", "seq")
SNAPSHOT_KEY = ("ticker", "snapshot_ts")


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest snapshot record for each ticker, regardless of its age."""
    return nullify_non_finite(last_per_key(history, ["ticker"], RECENCY_ORDER))


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Deduplicate by ticker and timestamp, keeping the most recently appended row."""
    value_cols = (name for name in history.columns if name not in SNAPSHOT_KEY)
    deduped_df = history.groupBy(*SNAPSHOT_KEY).agg(
        *(F.expr(f"max_by({n}, seq) AS {n}") for n in value_cols)
    )
    return nullify_non_finite(deduped_df)


def compacted(history: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_snapshots``, using a plan that is faster when all columns are needed."""
    return nullify_non_finite(last_per_key(history, SNAPSHOT_KEY, ["seq"]))


def latest_snapshot_date(history: DataFrame) -> Column:
    """Return the date of the latest snapshot, used in place of the current date."""
    return history.agg(F.to_date(F.max("snapshot_ts"))).scalar()


def build_ticker_timelines(history: DataFrame) -> Sequences:
    """Build time-ordered sequences for scanning each ticker's deduplicated snapshots, splitting skewed tickers."""
    return Sequences.fit(history, "ticker", ["snapshot_ts"])


def summarize_duplicate_appends(history: DataFrame) -> DataFrame:
    """For each ticker and timestamp, return the latest values, the row count and whether the rows differ."""
    value_cols = [
        name for name in history.columns if name not in ("seq", *SNAPSHOT_KEY)
    ]
    # Spark's hash skips nulls. Without null flags, moving a value to an adjacent null column would go undetected.
    fingerprint = F.xxhash64(
        *value_cols, *(F.expr(f"{name} IS NULL") for name in value_cols)
    )
    return (
        nullify_non_finite(history)
        .withColumn("fingerprint", fingerprint)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("seq").alias("seq"),
            month_start(F.col("snapshot_ts")).alias("month_start"),
            F.max_by("market_cap_m", "seq").alias("market_cap_m"),
            F.max_by("roce_pct", "seq").alias("roce_pct"),
            F.count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("corrected"),
        )
    )


def profile_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name and sector. Null values are forward-filled."""
    tracked_cols = ("name", "sector")
    timeline = build_ticker_timelines(history)
    filled_df = timeline.scan(
        deduplicate_snapshots(history).select(*SNAPSHOT_KEY, *tracked_cols),
        earlier_stamp=previous(F.col("snapshot_ts")),
        rows_left=running_sum(F.lit(1)).backward(),
        **{f"earlier_{name}": previous(F.col(name)) for name in tracked_cols},
    ).withColumns({name: F.coalesce(name, f"earlier_{name}") for name in tracked_cols})
    is_unchanged = F.col("earlier_stamp").isNotNull()
    for name in tracked_cols:
        is_unchanged &= F.col(name).eqNullSafe(F.col(f"earlier_{name}"))
    versions = timeline.scan(
        filled_df.where(~is_unchanged).select(
            *SNAPSHOT_KEY, *tracked_cols, "rows_left"
        ),
        valid_to=following(F.col("snapshot_ts")),
        rows_after=following(F.col("rows_left")),
        version_no=running_sum(F.lit(1)),
    )
    return versions.select(
        "ticker",
        "version_no",
        *tracked_cols,
        F.col("snapshot_ts").alias("valid_from"),
        "valid_to",
        (F.col("rows_left") - F.coalesce("rows_after", F.lit(0))).alias("snapshots"),
    )
