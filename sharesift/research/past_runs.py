"""Reconstruct past screen runs, which were stored without IDs, and compute the returns of their picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.history.prices import flag_spikes, get_price_points
from sharesift.history.snapshots import SNAPSHOT_KEY, build_ticker_timelines
from sharesift.operators.frames import union_by_name, nullify_non_finite
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize, materialize_and_count
from sharesift.operators.sequences import Sequences, last_known, previous

HORIZON_DAYS = (91, 182, 364)


def recover_runs(past_screens: DataFrame) -> DataFrame:
    """Add ``run_id``, ``run_ts``, ``run_rows`` and ``repeat_of`` to a screen history in ``row_id`` order.

    Each run was appended in ascending final rank order with nulls last, so a decrease in rank marks
    a new run. The run ID is its first ``row_id``. If a run duplicates the rows of an earlier run, in
    any order, ``repeat_of`` references the earliest such run.
    """
    rank = F.coalesce("final_rank", F.lit(float("inf")))
    df = nullify_non_finite(past_screens).withColumn("table", F.lit(0))
    row_sequence = Sequences.fit(df, "table", ["row_id"])
    is_run_start = F.isnull("rank_before") | (rank < F.col("rank_before"))
    df = row_sequence.scan(df, rank_before=previous(rank))
    df = row_sequence.scan(df, run_id=last_known(F.when(is_run_start, F.col("row_id"))))
    df = materialize(df.drop("table", "rank_before"))

    runs = materialize(
        df.groupBy("run_id").agg(
            F.max("snapshot_ts").alias("run_ts"),
            F.count("*").alias("run_rows"),
            _multiset_hash().alias("content"),
        )
    )
    original_runs = runs.groupBy("content").agg(F.min("run_id").alias("original"))
    runs = lookup_join(runs, original_runs, ["content"]).withColumn(
        "repeat_of", F.nullif("original", "run_id")
    )
    return lookup_join(df, runs.drop("content", "original"), ["run_id"])


def compute_pick_returns(
    runs: DataFrame, history: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute each pick's return at every horizon covered by the history, excluding duplicate runs.

    A pick is bought at its last price as of the run and sold at its last price within the horizon,
    so companies that left the universe are included. Price spikes, costs and dividends are excluded.
    """
    horizon_days = F.col("horizon_days")
    snapshot_ts = F.col("snapshot_ts")
    pick_events = (
        runs.where(F.isnull("repeat_of"))
        .select("row_id", "run_id", "ticker", "final_rank", "run_ts")
        .withColumn("horizon_days", F.explode(F.lit([0, *horizons])))
        .withColumns(
            {
                "snapshot_ts": F.col("run_ts") + F.make_dt_interval(horizon_days),
                "is_pick": F.lit(True),
            }
        )
        .where(snapshot_ts <= history.agg(F.max(snapshot_ts)).scalar())
    )
    prices = flag_spikes(
        get_price_points(history).select(*SNAPSHOT_KEY, "price_p"),
        build_ticker_timelines(history),
    )
    price_events = prices.where(F.isnull("direction")).select(
        *SNAPSHOT_KEY,
        F.lit(False).alias("is_pick"),
        F.lit(0).alias("row_id"),
        F.struct("price_p", snapshot_ts).alias("quote"),
    )
    # Forward-fill prices over a combined timeline; a range join would pair every pick with every earlier price.
    events, event_count = materialize_and_count(
        union_by_name([pick_events, price_events])
    )
    timeline = Sequences.fit(
        events, "ticker", ["snapshot_ts", "is_pick", "row_id"], event_count
    )
    sell_quote = F.when(F.col("last.snapshot_ts") > F.col("run_ts"), F.col("last"))
    buy_price = F.max(F.when(horizon_days == 0, F.col("last.price_p"))).over(
        Window.partitionBy("row_id")
    )
    trades = materialize(
        timeline.scan(events, last=last_known(F.col("quote")))
        .where("is_pick")
        .withColumns(
            {
                "buy_p": buy_price,
                "sell_p": sell_quote["price_p"],
                "sold_at": sell_quote["snapshot_ts"],
            }
        )
        .where(horizon_days > 0)
        .select(
            "row_id",
            horizon_days,
            "run_id",
            "ticker",
            "final_rank",
            "buy_p",
            "sell_p",
            "sold_at",
        )
        .withColumn("pick_return", F.col("sell_p") / F.col("buy_p") - 1)
    )
    run_returns = trades.groupBy("run_id", horizon_days).agg(
        F.avg("pick_return").alias("run_return")
    )
    return lookup_join(trades, run_returns, ["run_id", "horizon_days"])


def _multiset_hash() -> Column:
    """Return an order-independent 128-bit aggregate hash of the rows, including duplicates."""
    # Adding 0.0 normalizes -0.0 to 0.0.
    values = (
        (
            F.col(field.name) + 0.0
            if field.dataType == schemas.DOUBLE
            else F.col(field.name)
        ).cast("string")
        for field in schemas.TABLE_SCHEMAS[schemas.SCREEN_HISTORY]
    )
    digest = F.sha2(F.to_json(F.array(*values)), 256)
    hash_parts = (
        F.conv(digest.substr(start, 16), 16, 10).cast("decimal(28)")
        for start in (1, 17)
    )
    return F.array(*map(F.sum, hash_parts))
