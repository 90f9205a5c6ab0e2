"""Pipeline steps that score and rank companies from their stored figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.finance import recorded_score
from sharesift.history.ratings import (
    get_latest_ratings,
    stored_rating_score,
    parse_rating_counts,
)
from sharesift.operators.ranking import Ranking
from sharesift.run import RunContext
from sharesift.schemas import RATING_COUNTS, RATING_LINES
from sharesift.screens import first_stage
from sharesift.screens.second_stage import blend
from sharesift.settings import DEFAULT_SETTINGS, Settings


def enterprise_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's enterprise value with its market cap, total liabilities and cash."""
    companies = _load_companies(RunContext(spark, data_dir, settings))
    return companies.select(
        "ticker", "market_cap_m", "total_liabilities", "cash", "enterprise_value"
    )


def earnings_yields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's earnings yield with its operating profit and enterprise value."""
    companies = _load_companies(RunContext(spark, data_dir, settings))
    return companies.select(
        "ticker", "operating_profit", "enterprise_value", "earnings_yield"
    )


def factor_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all companies by each of the two factors, descending. Ties get their average rank."""
    return _score_companies(RunContext(spark, data_dir, settings)).rows.drop("rank_sum")


def rank_sums(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each company's two factor ranks."""
    return _score_companies(RunContext(spark, data_dir, settings)).rows.drop(
        *first_stage.FACTORS
    )


def first_stage_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all companies by rank sum, ascending. Ties get their average rank."""
    ranking = first_stage.with_first_stage_rank(
        _score_companies(RunContext(spark, data_dir, settings))
    )
    return ranking.rows.select("ticker", "rank_sum", "first_stage_rank")


def sorted_market(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sort all companies by rank sum, with unranked companies last."""
    ranking = first_stage.with_list_position(
        _score_companies(RunContext(spark, data_dir, settings))
    )
    return ranking.ordered_by("list_pos").select("list_pos", "ticker", "rank_sum")


def best_rank_sums(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the companies with the lowest rank sums, up to the shortlist size, breaking ties by ticker."""
    run = RunContext(spark, data_dir, settings)
    scored = _score_companies(run).rows.select("ticker", "rank_sum")
    return scored.orderBy(F.asc_nulls_last("rank_sum"), "ticker").limit(run.screen.size)


def rated_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join the shortlist to the latest stored ratings, dropping unrated companies."""
    blended = _blend_with_stored_ratings(RunContext(spark, data_dir, settings))
    return blended.select("ticker", "list_pos", "first_stage_rank", *RATING_LINES)


def row_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign zero-based report row numbers to the shortlisted companies that have a stored rating."""
    blended = _blend_with_stored_ratings(RunContext(spark, data_dir, settings))
    return blended.select("row_pos", "ticker", "first_stage_rank")


def weighted_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every stored rating by the weighted sum of its counts."""
    run = RunContext(spark, data_dir, settings)
    score = stored_rating_score(run.screen.analyst_weights)
    return run.ratings.select("rating_id", "ticker", score.alias("analyst_score"))


def recorded_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every stored rating as legacy reports did, by concatenating its counts as strings."""
    run = RunContext(spark, data_dir, settings)
    score_text = recorded_score(
        [F.col(name) for name in RATING_COUNTS], run.screen.analyst_weights
    )
    score = F.when(stored_rating_score().isNotNull(), score_text)
    return run.ratings.select("rating_id", "ticker", score.alias("recorded_score"))


def _load_companies(run: RunContext) -> DataFrame:
    return first_stage.company_figures(run.history, run.statements, run.screen)


def _score_companies(run: RunContext) -> Ranking:
    return first_stage.with_rank_sum(
        Ranking.of(_load_companies(run).select("ticker", *first_stage.FACTORS))
    )


def _blend_with_stored_ratings(run: RunContext) -> DataFrame:
    shortlisted = first_stage.shortlist(run.history, run.statements, run.screen)
    return blend(
        shortlisted, parse_rating_counts(get_latest_ratings(run.ratings)), run.screen
    )
