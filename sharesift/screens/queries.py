"""Entry points for the screen and its variants."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.history.snapshots import latest_snapshot_date
from sharesift.run import RunContext
from sharesift.screens import first_stage, portfolios, summaries, variants
from sharesift.settings import DEFAULT_SETTINGS, Settings

BLEND_RANKS = ("analyst_rank", "blend_score", "final_rank")


def value_quality_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all companies on earnings yield and return on capital, and keep the best."""
    run = RunContext(spark, data_dir, settings)
    return first_stage.shortlist(run.history, run.statements, run.screen)


def rank_all_infinite_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how ranks change when a zero enterprise value gives an infinite yield instead of null."""
    return variants.compare_infinite_yield_ranks(
        _load_companies(RunContext(spark, data_dir, settings))
    )


def investable_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen non-financial index members that meet the market cap and data freshness thresholds."""
    run = RunContext(spark, data_dir, settings)
    as_of_date = latest_snapshot_date(run.history)
    return variants.build_investable_shortlist(
        _load_companies(run), run.universe, as_of_date, run.screen.size
    )


def sector_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank companies within each sector and return the top five per sector."""
    return variants.select_top_per_group(
        _load_companies(RunContext(spark, data_dir, settings)), "sector"
    )


def screen_weight_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how the shortlist changes as factor weight shifts from quality to value."""
    run = RunContext(spark, data_dir, settings)
    return variants.sweep_factor_weights(_load_companies(run), run.screen.size)


def multi_year_earnings_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen on mean operating profit to reduce the effect of a single strong year."""
    run = RunContext(spark, data_dir, settings)
    return variants.build_mean_earnings_shortlist(
        _load_companies(run), run.statements, run.screen.size
    )


def multi_factor_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the market on the combined value, quality, income, price-to-book and gearing factors."""
    return variants.rank_by_factors(
        _load_companies(RunContext(spark, data_dir, settings))
    )


def approx_market_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate every company's value and quality ranks without a global sort."""
    return variants.estimate_market_ranking(
        _load_companies(RunContext(spark, data_dir, settings))
    )


def frontier_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each sector's top Pareto layers on value and quality."""
    return portfolios.compute_sector_frontiers(
        _load_companies(RunContext(spark, data_dir, settings))
    )


def capped_index_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Weight each index's members by market cap, capping each weight at 10%."""
    run = RunContext(spark, data_dir, settings)
    return portfolios.compute_capped_weights(run.universe, run.history)


def sector_valuation_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate size, value and quality metrics by index and sector, with subtotals."""
    run = RunContext(spark, data_dir, settings)
    return summaries.build_valuation_rollup(
        _load_companies(run), run.universe, run.screen.size
    )


def company_fact_sheet(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each company's listing, latest snapshot and latest statement into one row."""
    run = RunContext(spark, data_dir, settings)
    return summaries.build_fact_sheets(run.universe, run.history, run.statements)


def _load_companies(run: RunContext) -> DataFrame:
    return first_stage.company_figures(run.history, run.statements, run.screen)
