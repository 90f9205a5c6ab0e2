"""Model entry points. Predictive models also report evaluation metrics on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.history.prices import compute_forward_returns
from sharesift.history.snapshots import latest_snapshots
from sharesift.models import descriptions, structure, valuation
from sharesift.models.themes import discover_themes, theme_reach
from sharesift.operators.lineage import materialize
from sharesift.operators.ranking import Ranking
from sharesift.research.queries import load_or_compute_monthly_scores
from sharesift.run import RunContext
from sharesift.screens.first_stage import (
    select_top_ranked,
    company_figures,
    with_rank_sum,
)
from sharesift.screens.variants import select_top_per_group
from sharesift.settings import DEFAULT_SETTINGS, Settings


def sector_from_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict sectors from business descriptions; store the held-out accuracy per sector."""
    run = RunContext(spark, data_dir, settings)
    predictions = materialize(
        descriptions.classify_sectors(latest_snapshots(run.history))
    )
    run.report("sector_accuracy", descriptions.accuracy_by_sector(predictions))
    return predictions


def activity_themes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster business descriptions into themes and assign each company its primary theme."""
    run = RunContext(spark, data_dir, settings)
    themes = discover_themes(latest_snapshots(run.history))
    run.report("theme_reach", theme_reach(themes))
    return themes


def theme_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank companies within each business theme and keep the top five per theme."""
    run = RunContext(spark, data_dir, settings)
    themes = discover_themes(latest_snapshots(run.history)).select("ticker", "theme")
    companies = company_figures(run.history, run.statements, run.screen)
    return select_top_per_group(companies.join(themes, "ticker"), "theme")


def roce_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing return on capital from other metrics so that every company can be ranked."""
    run = RunContext(spark, data_dir, settings)
    estimates = valuation.impute_roce(company_figures(run.history, run.statements))
    run.report("roce_imputation_errors", valuation.compute_imputation_errors(estimates))
    return estimates


def imputed_roce_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the screen with imputed return on capital to find companies excluded by missing data."""
    run = RunContext(spark, data_dir, settings)
    companies = company_figures(run.history, run.statements, run.screen)
    estimates = valuation.impute_roce(companies, keep=["earnings_yield"])
    imputed = estimates.select(
        "ticker", "earnings_yield", F.col("filled_pct").alias("roce_pct"), "imputed"
    )
    return select_top_ranked(with_rank_sum(Ranking.of(imputed)), run.screen.size).drop(
        "rank_sum"
    )


def forward_return_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit factor weights on earlier months and predict returns for the last seven months."""
    run = RunContext(spark, data_dir, settings)
    predictions = valuation.predict_returns(
        load_or_compute_monthly_scores(run), compute_forward_returns(run.history)
    )
    run.report("return_model_quality", valuation.evaluate_predictions(predictions))
    return predictions.drop("rank_sum")


def fair_value_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate fair value from profit and quality within each sector to identify undervalued companies."""
    run = RunContext(spark, data_dir, settings)
    return valuation.estimate_fair_values(company_figures(run.history, run.statements))


def nearest_peers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each company's five most similar peers in its sector."""
    return structure.find_sector_peers(
        latest_snapshots(RunContext(spark, data_dir, settings).history)
    )


def company_style_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster companies into eight styles by value, quality, gearing and income."""
    run = RunContext(spark, data_dir, settings)
    return structure.assign_style_clusters(company_figures(run.history, run.statements))


def ratio_principal_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run PCA on the stored ratios to find uncorrelated factors and avoid double counting in rankings."""
    return structure.compute_principal_components(
        latest_snapshots(RunContext(spark, data_dir, settings).history)
    )
