"""Data quality checks for the fundamentals history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.functions.finance import percent_of
from sharesift.history.snapshots import latest_snapshots, latest_snapshot_date
from sharesift.history.statements import get_latest_statements
from sharesift.operators.frames import nullify_non_finite
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize
from sharesift.operators.medians import exact_medians
from sharesift.schemas import SNAPSHOT_FIGURES
from sharesift.screens.first_stage import with_valuation, with_valuation_items

MONITORED_RATIOS = ("roce_pct", "pe_ratio", "price_to_book")
# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def find_market_cap_mismatches(history: DataFrame) -> DataFrame:
    """Return rows whose index list market cap differs from the company page's by over 5% and over 1 million."""
    cap_diff = F.col("gap_m")
    page_cap = F.col("page_market_cap_m")
    latest = latest_snapshots(history).select("seq", F.lit(True).alias("is_latest"))
    return (
        nullify_non_finite(history)
        .withColumn("gap_m", F.col("market_cap_m") - page_cap)
        .where(
            (page_cap > 0) & (F.abs(cap_diff) > 1) & (F.abs(cap_diff) > page_cap / 20)
        )
        .select(
            "seq",
            "ticker",
            "snapshot_ts",
            "market_cap_m",
            page_cap,
            cap_diff,
            percent_of(cap_diff, page_cap).alias("gap_pct"),
            (F.col("price_p") * F.col("page_shares_m") / 100).alias("implied_cap_m"),
        )
        .join(latest, "seq", "left")
        .fillna({"is_latest": False})
    )


def audit_screen_coverage(
    universe: DataFrame, history: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return the first ranking exclusion reason, if any, and the data age for every ticker in any input."""
    all_tickers = with_valuation(
        latest_snapshots(history)
        .join(with_valuation_items(get_latest_statements(statements)), "ticker", "full")
        .join(
            universe.select("ticker", F.lit(True).alias("in_universe")),
            "ticker",
            "full",
        )
    )
    status = (
        F.when(F.isnull("snapshot_ts"), "no_snapshot")
        .when(F.isnull("period_pos"), "no_statement")
        .when(F.isnull("enterprise_value"), "no_enterprise_value")
        .when(F.col("enterprise_value") == 0, "zero_enterprise_value")
        .when(F.isnull("operating_profit"), "no_profit")
        .when(F.isnull("roce_pct"), "no_roce")
        .otherwise("ranked")
    )
    return all_tickers.select(
        "ticker",
        status.alias("status"),
        F.isnotnull("in_universe").alias("in_universe"),
        F.datediff(latest_snapshot_date(history), F.to_date("snapshot_ts")).alias(
            "age_days"
        ),
        "fiscal_year",
    )


def find_collection_gaps(history: DataFrame, max_days: int = 45) -> DataFrame:
    """Return snapshot gaps longer than ``max_days``, including open-ended gaps.

    Deduplicating by ticker and date first keeps window partitions small, even for frequently polled tickers.
    """
    snapshot_dates = history.select(
        "ticker", F.to_date("snapshot_ts").alias("last_seen")
    ).distinct()
    next_seen = F.lead("last_seen").over(
        Window.partitionBy("ticker").orderBy("last_seen")
    )
    return (
        snapshot_dates.withColumn("next_seen", next_seen)
        .withColumn(
            "gap_days",
            F.datediff(
                F.coalesce("next_seen", latest_snapshot_date(history)), "last_seen"
            ),
        )
        .where(F.col("gap_days") > max_days)
    )


def profile_columns_by_month(
    history: DataFrame, columns: Sequence[str] = SNAPSHOT_FIGURES
) -> DataFrame:
    """Compute null, zero, negative and distinct counts, plus min, max and mean, per month and column."""
    value, frequency = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    value_counts = (
        nullify_non_finite(history)
        .select(month_start(F.col("snapshot_ts")).alias("month_start"), *columns)
        .select("month_start", F.posexplode(F.array(*columns)).alias("figure", "value"))
        .groupBy("month_start", "figure", "value")
        .count()
    )
    return (
        value_counts.groupBy("month_start", "figure")
        .agg(
            F.get(F.lit(list(columns)), "figure").alias("column_name"),
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("missing"),
            count_rows_where(value == 0).alias("zeros"),
            count_rows_where(value < 0).alias("negatives"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(
                F.sum(value * frequency), count_rows_where(value.isNotNull())
            ).alias("mean_value"),
        )
        .drop("figure")
    )


def find_sector_outliers(
    history: DataFrame, metrics: Sequence[str] = MONITORED_RATIOS
) -> DataFrame:
    """Find per-sector outliers among the latest ratios using the median absolute deviation (MAD)."""
    group_keys = ["sector", "metric"]
    metric_values = materialize(
        latest_snapshots(history)
        .unpivot(["ticker", "sector"], list(metrics), "metric", "metric_value")
        .dropna()
    )
    sector_medians = exact_medians(
        metric_values, group_keys, F.col("metric_value"), "sector_median"
    )
    with_medians = lookup_join(metric_values, sector_medians, group_keys)
    deviation = F.col("metric_value") - F.col("sector_median")
    sector_mads = exact_medians(
        with_medians, group_keys, F.abs(deviation), "sector_mad"
    )
    return (
        lookup_join(with_medians, sector_mads, group_keys)
        .select(
            "ticker", "metric", "sector", "metric_value", "sector_median", "sector_mad"
        )
        .withColumn("score", F.try_divide(MAD_SCALE * deviation, "sector_mad"))
        .where(F.abs("score") > OUTLIER_THRESHOLD)
    )
