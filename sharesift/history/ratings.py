"""Transformations on the analyst rating history, which stores counts as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import analyst_score
from sharesift.functions.text import to_count
from sharesift.operators.frames import union_by_name
from sharesift.operators.selection import last_per_key
from sharesift.operators.sequences import Sequences, last_known
from sharesift.schemas import RATING_COUNTS
from sharesift.settings import DEFAULT_SCREEN

RATING_ORDER = ("fetched_at", "rating_id")


def stored_rating_score(
    weights: Sequence[int] = DEFAULT_SCREEN.analyst_weights,
) -> Column:
    """Compute the analyst score of a stored rating; null unless all five counts parse successfully."""
    return analyst_score([to_count(F.col(name)) for name in RATING_COUNTS], weights)


def parse_rating_counts(ratings: DataFrame) -> DataFrame:
    """Parse the five count columns as integers; invalid values become null."""
    return ratings.withColumns({name: to_count(F.col(name)) for name in RATING_COUNTS})


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating record for each ticker."""
    return last_per_key(ratings, ["ticker"], RATING_ORDER)


def join_ratings_as_of(
    history: DataFrame,
    ratings: DataFrame,
    weights: Sequence[int] = DEFAULT_SCREEN.analyst_weights,
) -> DataFrame:
    """As-of join each snapshot to its ticker's latest rating at or before the snapshot timestamp.

    Snapshots and ratings are unioned into one timeline, and the ratings are forward-filled.
    Joining on ticker instead would pair every snapshot with every earlier rating.
    """
    rating = F.struct(
        "rating_id",
        F.col("fetched_at").alias("rated_at"),
        "consensus",
        stored_rating_score(weights).alias("analyst_score"),
    )
    order_cols = ["at", "is_snapshot", "id"]
    snapshots = history.select("ticker", "snapshot_ts", F.lit(True), "seq").toDF(
        "ticker", *order_cols
    )
    rating_events = ratings.select(
        "ticker", "fetched_at", F.lit(False), "rating_id", rating
    ).toDF("ticker", *order_cols, "rating")
    timeline = Sequences.fit(
        union_by_name([snapshots, rating_events]), "ticker", order_cols
    )
    return (
        timeline.scan(
            union_by_name([snapshots, rating_events.distinct()]),
            in_force=last_known(F.col("rating")),
        )
        .where("is_snapshot")
        .select(
            F.col("id").alias("seq"),
            "ticker",
            F.col("at").alias("snapshot_ts"),
            "in_force.*",
        )
    )
