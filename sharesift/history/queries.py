"""Entry points for analyzing historical company data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharesift.history import identity, prices, ratings, sketches, statements
from sharesift.run import RunContext
from sharesift.settings import DEFAULT_SETTINGS, Settings


def monthly_price_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate prices into monthly OHLC bars with one-month forward returns."""
    return prices.build_monthly_bars(
        RunContext(spark, data_dir, settings).history
    ).drop("sector", "market_cap_m")


def price_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect isolated price spikes, such as prices quoted in the wrong unit."""
    return prices.find_spikes(RunContext(spark, data_dir, settings).history)


def rolling_52_week_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rolling 52-week high, low and mean at each price point."""
    return prices.compute_rolling_price_stats(
        RunContext(spark, data_dir, settings).history
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each company's maximum drawdown and recovery timestamp."""
    return prices.compute_max_drawdowns(RunContext(spark, data_dir, settings).history)


def sector_return_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a monthly index per sector, weighted by market cap."""
    return prices.build_sector_indices(RunContext(spark, data_dir, settings).history)


def return_risk_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each company's volatility and market beta."""
    return prices.compute_risk_profiles(RunContext(spark, data_dir, settings).history)


def statement_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute margins and period-over-period growth."""
    return statements.compute_period_growth(
        RunContext(spark, data_dir, settings).statements
    )


def snapshots_with_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each snapshot to the latest analyst rating as of its timestamp."""
    run = RunContext(spark, data_dir, settings)
    return ratings.join_ratings_as_of(
        run.history, run.ratings, run.screen.analyst_weights
    )


def company_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group tickers that belong to the same company across ticker and name changes."""
    return identity.build_identity_groups(RunContext(spark, data_dir, settings).history)


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of key ratios per sector, for setting screen thresholds."""
    return sketches.estimate_ratio_quantiles(
        RunContext(spark, data_dir, settings).history
    )
