"""Detect analyst consensus upgrades and downgrades as ratings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.history.ratings import RATING_ORDER
from sharesift.operators.lineage import materialize, materialize_and_count
from sharesift.operators.selection import first_per_key
from sharesift.operators.sequences import Sequences, previous
from sharesift.run import RunContext
from sharesift.schemas import RATING_COUNTS, RATINGS
from sharesift.settings import DEFAULT_SETTINGS, Settings
from sharesift.streaming.sinks import KeyedTable, drain

CONSENSUS_TRANSITIONS = "consensus_steps"
RATED_MONTHS = "rated_months"
RATING_SCALE = list(RATING_COUNTS.values())


def rated_months(batch_df: DataFrame, month_index: KeyedTable) -> DataFrame:
    """Return sorted arrays per ticker in the batch: all rated ``months``, and those ``touched`` by the batch."""
    batch_months = batch_df.groupBy("ticker").agg(
        F.collect_set("month").alias("touched")
    )
    combined = month_index.with_stored(
        batch_months.withColumn("months", F.col("touched")), batch_df.select("ticker")
    )

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    return combined.groupBy("ticker").agg(
        union_arrays("months"), union_arrays("touched")
    )


def recompute_transitions(
    batch_df: DataFrame, ticker_months: DataFrame, transitions: KeyedTable
) -> DataFrame:
    """Compute transitions for the new ratings and for stored ratings that now directly follow one.

    Each row has ``old_consensus`` and the change in ``notches``, positive towards Buy. Adjacent ratings
    fall in the same month or the nearest months in ``ticker_months``, so only those partitions are read.
    """

    def is_touched_or_adjacent(month: Column, i: Column) -> Column:
        return F.arrays_overlap(
            F.array(F.get("months", i - 1), month, F.get("months", i + 1)), "touched"
        )

    lookup_keys = ticker_months.select(
        "ticker", F.explode(F.filter("months", is_touched_or_adjacent)).alias("month")
    )
    merged = transitions.with_stored(
        batch_df.withColumn("is_new", F.lit(True)), lookup_keys
    ).fillna({"is_new": False})
    ratings, row_count = materialize_and_count(
        first_per_key(merged, ["rating_id"], ["is_new"])
    )
    sequences = Sequences.fit(ratings, "ticker", RATING_ORDER, row_count)
    old_consensus = F.col("before")
    new_consensus = F.col("new_consensus")
    return (
        sequences.scan(
            ratings,
            before=previous(new_consensus),
            follows_new=previous(F.col("is_new")),
        )
        .where(F.col("is_new") | F.col("follows_new"))
        .select(
            "rating_id",
            "ticker",
            "fetched_at",
            old_consensus.alias("old_consensus"),
            new_consensus,
            (_consensus_rank(old_consensus) - _consensus_rank(new_consensus)).alias(
                "notches"
            ),
            "month",
        )
    )


def stream_consensus_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track consensus changes, recomputing them when a late rating falls between two others.

    Every rating is stored with its transition, partitioned by month, so a retracted change becomes a
    row with 0 notches. An index table with one row per ticker determines which months a batch reads.
    """
    run = RunContext(spark, data_dir, settings)
    transitions = KeyedTable(
        run.store, CONSENSUS_TRANSITIONS, ["month", "rating_id"], split_by=["month"]
    )
    month_index = KeyedTable(run.store, RATED_MONTHS, ["ticker"])
    valid_ratings = run.stream(RATINGS).where(F.col("consensus").isin(RATING_SCALE))
    month = month_start(F.col("fetched_at")).alias("month")
    valid_ratings = valid_ratings.select(
        "ticker", *RATING_ORDER, F.col("consensus").alias("new_consensus"), month
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ticker_months = materialize(rated_months(batch_df, month_index))
        transitions.upsert(
            recompute_transitions(batch_df, ticker_months, transitions), batch_id
        )
        month_index.upsert(ticker_months.drop("touched"), batch_id)

    drain(valid_ratings, run.store, transitions.name, process_batch)
    return transitions.read().where(F.col("notches") != 0).drop("month")


def _consensus_rank(consensus: Column) -> Column:
    return F.array_position(F.lit(RATING_SCALE), consensus).cast("int")
