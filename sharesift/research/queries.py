"""Entry points for replaying and backtesting the screen on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.functions.finance import total
from sharesift.history.prices import compute_forward_returns
from sharesift.operators.ranking import Ranking
from sharesift.research import past_runs, performance, stability
from sharesift.research.replay import compute_monthly_scores
from sharesift.run import RunContext
from sharesift.schemas import PAST_SCREENS
from sharesift.screens.first_stage import with_first_stage_rank, with_list_position
from sharesift.settings import DEFAULT_SETTINGS, Settings

MONTHLY_RANKINGS = "monthly_rankings"


def monthly_screen_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the full ranking for each historical month, using only data available at month end."""
    run = RunContext(spark, data_dir, settings)
    scores = compute_monthly_scores(run.history, run.statements, run.screen)
    rankings = with_list_position(with_first_stage_rank(scores)).rows.drop("rank_sum")
    return run.save(
        MONTHLY_RANKINGS,
        rankings.hint("rebalance", "month_start"),
        split_by=["month_start"],
    )


def screen_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the monthly shortlist against the market."""
    run = RunContext(spark, data_dir, settings)
    return performance.backtest(
        load_or_compute_monthly_scores(run),
        compute_forward_returns(run.history),
        run.screen.size,
    )


def rank_decile_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute next-month returns by decile to test whether better-ranked companies outperform."""
    run = RunContext(spark, data_dir, settings)
    return performance.compute_decile_returns(
        load_or_compute_monthly_scores(run), compute_forward_returns(run.history)
    )


def factor_rank_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly rank correlations of the value, quality and combined factors with forward returns."""
    run = RunContext(spark, data_dir, settings)
    return performance.compute_factor_correlations(
        load_or_compute_monthly_scores(run), compute_forward_returns(run.history)
    )


def shortlist_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track which companies enter, stay on and leave the shortlist from month to month."""
    run = RunContext(spark, data_dir, settings)
    return stability.turnover(load_or_compute_monthly_scores(run), run.screen.size)


def rank_transition_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 12-month transition matrix between rank deciles."""
    return stability.compute_decile_transitions(
        load_or_compute_monthly_scores(RunContext(spark, data_dir, settings))
    )


def buffered_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a monthly shortlist that reduces turnover by applying a rank buffer to existing holdings."""
    run = RunContext(spark, data_dir, settings)
    return stability.compute_buffered_holdings(
        load_or_compute_monthly_scores(run), run.screen.size
    )


def screen_run_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct runs from past screen results, save the deduplicated runs and report the duplicates."""
    run = RunContext(spark, data_dir, settings)
    recovered = past_runs.recover_runs(run.table(PAST_SCREENS))
    run_columns = ["run_id", "run_ts", "run_rows", "repeat_of"]
    run.save(
        "past_screen_runs", recovered.where(F.isnull("repeat_of")).drop("repeat_of")
    )
    run.report(
        "repeated_screen_runs",
        recovered.where(F.isnotnull("repeat_of")).select(run_columns).distinct(),
    )
    return recovered.select("row_id", "ticker", "final_rank", *run_columns)


def published_pick_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute 3-, 6- and 12-month returns for the picks published by past runs."""
    run = RunContext(spark, data_dir, settings)
    return past_runs.compute_pick_returns(
        past_runs.recover_runs(run.table(PAST_SCREENS)), run.history
    )


def load_or_compute_monthly_scores(run: RunContext) -> Ranking:
    """Load the monthly scores saved by this run, or compute them, since another run's may be stale."""
    if not run.store.has_run(MONTHLY_RANKINGS, run.run_id):
        return compute_monthly_scores(run.history, run.statements, run.screen)
    stored = run.store.read_run(MONTHLY_RANKINGS, run.run_id).drop(
        "first_stage_rank", "list_pos"
    )
    return Ranking.of(
        stored.withColumn("rank_sum", total("value_rank", "quality_rank")),
        ["month_start"],
    )
