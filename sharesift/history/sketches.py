"""Approximate aggregations over the full history, using fixed-size sketches merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.operators.frames import nullify_non_finite

KEY_RATIOS = ("roce_pct", "pe_ratio", "dividend_yield_pct", "market_cap_m")
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
HLL_BITS = 14


def estimate_ratio_quantiles(
    history: DataFrame,
    metrics: Sequence[str] = KEY_RATIOS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles and an exact value count for each sector and metric."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        nullify_non_finite(history)
        .unpivot("sector", list(metrics), "metric", "value")
        .dropna()
        .groupBy("sector", "metric")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "sector", "metric", "value_count", F.inline(F.arrays_zip("pct", "estimate"))
        )
        .select("sector", "metric", "pct", "value_count", "estimate")
    )


def coverage_summaries(history: DataFrame) -> DataFrame:
    """Compute the row count, HLL sketch of tickers and maximum ``seq`` per sector and month."""
    return (
        history.where(F.col("sector").isNotNull())
        .groupBy("sector", month_start(F.col("snapshot_ts")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), HLL_BITS).alias("tickers"),
            F.max("seq").alias("last_seq"),
        )
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct tickers per sector. A month may have multiple summaries."""
    cumulative_window = Window.partitionBy("sector").orderBy("month_start")
    return (
        summaries.groupBy("sector", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("tickers").alias("tickers"),
        )
        .withColumn("month_tickers", F.hll_sketch_estimate("tickers"))
        .withColumn(
            "tickers_to_date",
            F.hll_sketch_estimate(F.hll_union_agg("tickers").over(cumulative_window)),
        )
        .drop("tickers")
    )
