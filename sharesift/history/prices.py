"""Price time series built from irregularly sampled snapshots. Dividends are ignored throughout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.clock import (
    epoch_micros,
    floor_div,
    duration_to_micros,
    month_start,
)
from sharesift.history.snapshots import (
    SNAPSHOT_KEY,
    build_ticker_timelines,
    deduplicate_snapshots,
)
from sharesift.operators.lineage import materialize
from sharesift.operators.sequences import (
    Sequences,
    following,
    previous,
    running_max,
    running_min,
    running_sum,
)

# A price that changes by more than this factor is assumed to be quoted in the wrong unit.
WRONG_UNIT_FACTOR = 10


def get_price_points(history: DataFrame) -> DataFrame:
    """Return deduplicated snapshots with a positive price. A price of 0 means trading was suspended."""
    return deduplicate_snapshots(history).where(F.col("price_p") > 0)


def flag_spikes(points: DataFrame, timeline: Sequences) -> DataFrame:
    """Add the previous and next prices, and set ``direction`` where a price spikes relative to both."""
    price = F.col("price_p")
    prev_price = F.col("previous_p")
    next_price = F.col("next_p")
    is_up = (price > WRONG_UNIT_FACTOR * prev_price) & (
        price > WRONG_UNIT_FACTOR * next_price
    )
    is_down = (prev_price > WRONG_UNIT_FACTOR * price) & (
        next_price > WRONG_UNIT_FACTOR * price
    )
    with_neighbours = timeline.scan(
        points, previous_p=previous(price), next_p=following(price)
    )
    return with_neighbours.withColumn(
        "direction", F.when(is_up, "up").when(is_down, "down")
    )


def find_spikes(history: DataFrame) -> DataFrame:
    """Return price points that spike relative to both the previous and next price."""
    points = get_price_points(history).select(*SNAPSHOT_KEY, "seq", "price_p")
    return flag_spikes(points, build_ticker_timelines(history)).where(
        F.col("direction").isNotNull()
    )


def build_monthly_bars(history: DataFrame) -> DataFrame:
    """Build an OHLC bar for each ticker and month with prices, including the one-month forward return.

    ``sector`` and ``market_cap_m`` are as of the close. The window runs after aggregation, so each
    partition has only one row per month.
    """
    bars = (
        get_price_points(history)
        .groupBy("ticker", month_start(F.col("snapshot_ts")).alias("month_start"))
        .agg(
            F.min_by("price_p", "snapshot_ts").alias("open_p"),
            F.max("price_p").alias("high_p"),
            F.min("price_p").alias("low_p"),
            F.max_by("price_p", "snapshot_ts").alias("close_p"),
            F.count("*").alias("points"),
            F.max_by("sector", "snapshot_ts").alias("sector"),
            F.max_by("market_cap_m", "snapshot_ts").alias("market_cap_m"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    is_adjacent = F.lead("month_start").over(ticker_window) == F.add_months(
        "month_start", 1
    )
    price_ratio = F.lead("close_p").over(ticker_window) / F.col("close_p")
    is_plausible = price_ratio.between(1 / WRONG_UNIT_FACTOR, WRONG_UNIT_FACTOR)
    return bars.withColumn(
        "forward_return", F.when(is_adjacent & is_plausible, price_ratio - 1)
    )


def compute_forward_returns(history: DataFrame) -> DataFrame:
    """Return ``ticker``, ``month_start`` and ``forward_return`` for bars with a non-null return."""
    return (
        build_monthly_bars(history)
        .select("ticker", "month_start", "forward_return")
        .dropna()
    )


def compute_rolling_price_stats(
    history: DataFrame, lookback: timedelta = timedelta(weeks=52)
) -> DataFrame:
    """Compute the rolling count, high, low and mean over the lookback window at each price point.

    A sliding window frame would re-aggregate its rows for every point, which is quadratic for a
    frequently polled ticker. Instead, time is bucketed into blocks of length ``lookback``, and each
    point gets a copy (``is_echo``) shifted forward by ``lookback``. A point's window then consists
    of the original points up to it and the shifted copies after it within its block, which takes
    just two running aggregates.
    """
    lookback_micros = duration_to_micros(lookback)

    def add_shifted_copies(df: DataFrame) -> DataFrame:
        ts_micros = epoch_micros(F.col("snapshot_ts")) + F.when(
            F.col("is_echo"), lookback_micros
        ).otherwise(0)
        return df.withColumn("is_echo", F.explode(F.lit([False, True]))).withColumn(
            "at", ts_micros
        )

    timeline = Sequences.fit(
        add_shifted_copies(history), "ticker", ["at", "is_echo"], 2 * history.count()
    )
    expanded_df = add_shifted_copies(
        get_price_points(history).select(*SNAPSHOT_KEY, "price_p")
    )
    scans = {}
    for prefix, row_filter in (("own", ~F.col("is_echo")), ("echo", F.col("is_echo"))):
        price = F.when(row_filter, F.col("price_p"))
        for name, scan in (
            ("count", running_sum(row_filter.cast("int"))),
            ("sum", running_sum(F.coalesce(price, F.lit(0.0)))),
            ("high", running_max(price)),
            ("low", running_min(price)),
        ):
            scans[f"{prefix}_{name}"] = scan.backward() if prefix == "echo" else scan
    bucketed_df = expanded_df.withColumn(
        "block", floor_div(F.col("at"), lookback_micros)
    )
    point_count = F.col("own_count") + F.col("echo_count")
    return (
        timeline.scan(bucketed_df, restart_on=["block"], **scans)
        .where(~F.col("is_echo"))
        .select(
            *SNAPSHOT_KEY,
            "price_p",
            point_count.alias("points"),
            F.greatest("own_high", "echo_high").alias("high_p"),
            F.least("own_low", "echo_low").alias("low_p"),
            ((F.col("own_sum") + F.col("echo_sum")) / point_count).alias("mean_p"),
        )
    )


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery timestamp, excluding price spikes."""
    timeline = build_ticker_timelines(history)
    points = get_price_points(history).select(*SNAPSHOT_KEY, "price_p")
    points = (
        flag_spikes(points, timeline)
        .where(F.col("direction").isNull())
        .select(*points.columns)
    )
    timestamp = F.col("snapshot_ts")
    price = F.col("price_p")
    peak = F.col("peak")
    earliest_tiebreaker = -epoch_micros(timestamp)
    points = timeline.scan(
        points, peak=running_max(F.struct(price, earliest_tiebreaker, timestamp))
    )
    points = timeline.scan(
        points, recovered_ts=following(F.when(price >= peak.price_p, timestamp))
    )
    details = {
        "peak_ts": peak.snapshot_ts,
        "peak_p": peak.price_p,
        "trough_ts": timestamp,
        "trough_p": price,
        "recovered_ts": F.col("recovered_ts"),
    }
    drawdown = F.struct(
        (1 - price / peak.price_p).alias("drawdown"),
        earliest_tiebreaker,
        *(value.alias(name) for name, value in details.items()),
    )
    max_drawdowns = (
        points.groupBy("ticker")
        .agg(F.max(drawdown).alias("fall"))
        .select("ticker", "fall.*")
    )
    detail_cols = (
        F.when(F.col("drawdown") > 0, F.col(name)).alias(name) for name in details
    )
    return max_drawdowns.select("ticker", "drawdown", *detail_cols)


def build_sector_indices(history: DataFrame) -> DataFrame:
    """Compound each sector's market-cap-weighted monthly returns into an index with a base of 100."""
    weight = F.col("market_cap_m")
    forward_return = F.col("forward_return")
    cumulative_window = Window.partitionBy("sector").orderBy("month_start")
    return (
        build_monthly_bars(history)
        .where(forward_return.isNotNull() & F.col("sector").isNotNull() & (weight > 0))
        .groupBy("sector", "month_start")
        .agg(
            F.count("*").alias("companies"),
            F.sum(weight).alias("total_cap_m"),
            (F.sum(weight * forward_return) / F.sum(weight)).alias("sector_return"),
        )
        .withColumn(
            "index_level",
            100 * F.product(1 + F.col("sector_return")).over(cumulative_window),
        )
    )


def compute_risk_profiles(history: DataFrame, min_months: int = 12) -> DataFrame:
    """Compute each ticker's mean return, volatility, and alpha and beta against the equal-weighted market."""
    returns = materialize(compute_forward_returns(history))
    market_returns = returns.groupBy("month_start").agg(
        F.avg("forward_return").alias("market")
    )
    has_market_variance = F.min("market") < F.max("market")
    return (
        returns.join(F.broadcast(market_returns), "month_start")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("months"),
            F.avg("forward_return").alias("mean_return"),
            F.stddev_samp("forward_return").alias("volatility"),
            F.when(has_market_variance, F.regr_slope("forward_return", "market")).alias(
                "beta"
            ),
            F.when(
                has_market_variance, F.regr_intercept("forward_return", "market")
            ).alias("alpha"),
        )
        .where(F.col("months") >= min_months)
    )
