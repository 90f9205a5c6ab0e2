"""Measure how well the screen's rankings predict forward returns.

Inputs come from ``replay.compute_monthly_scores`` and ``history.prices.compute_forward_returns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.operators.correlation import rank_correlations
from sharesift.operators.lineage import materialize
from sharesift.operators.medians import exact_medians
from sharesift.operators.ranking import Ranking
from sharesift.operators.selection import top_per_key
from sharesift.research.replay import MONTH_KEY
from sharesift.screens.first_stage import (
    FACTORS,
    with_first_stage_rank,
    with_list_position,
)
from sharesift.settings import DEFAULT_SCREEN


def assign_deciles(scores: Ranking) -> DataFrame:
    """Assign each ticker a monthly rank decile, where 1 is best and null means unranked."""
    positions = with_list_position(scores.count(ranked="rank_sum")).rows
    decile = F.when(
        F.isnotnull("rank_sum"), F.ceil(10 * F.col("list_pos") / F.col("ranked"))
    )
    return positions.select(*MONTH_KEY, decile.cast("int").alias("decile"))


def backtest(
    scores: Ranking, returns: DataFrame, size: int = DEFAULT_SCREEN.size
) -> DataFrame:
    """Compare monthly shortlist returns with market returns, both equal-weighted and excluding costs."""
    scored_returns = materialize(
        scores.rows.select(*MONTH_KEY, "rank_sum").join(returns, MONTH_KEY, "left")
    )
    rank_order = [F.asc_nulls_last("rank_sum"), "ticker"]
    portfolio = (
        top_per_key(scored_returns, ["month_start"], rank_order, size, "list_pos")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("holdings"),
            F.count("forward_return").alias("priced"),
            F.avg("forward_return").alias("portfolio_return"),
        )
    )
    market = scored_returns.groupBy("month_start").agg(
        F.avg("forward_return").alias("market_return")
    )

    def compound_returns(return_col: str) -> Column:
        return F.product(1 + F.coalesce(return_col, F.lit(0.0))).over(
            Window.orderBy("month_start")
        )

    monthly_returns = portfolio.join(market, "month_start")
    return monthly_returns.withColumns(
        {
            f"{prefix}_growth": compound_returns(f"{prefix}_return")
            for prefix in ("portfolio", "market")
        }
    )


def compute_decile_returns(scores: Ranking, returns: DataFrame) -> DataFrame:
    """Compute the mean and median forward return per month and decile."""
    group_keys = ["month_start", "decile"]
    decile_returns = materialize(
        assign_deciles(scores)
        .dropna()
        .join(returns, MONTH_KEY, "left")
        .select(*group_keys, "forward_return")
    )
    decile_stats = decile_returns.groupBy(*group_keys).agg(
        F.count("*").alias("companies"),
        F.count("forward_return").alias("priced"),
        F.avg("forward_return").alias("mean_return"),
    )
    medians = exact_medians(
        decile_returns, group_keys, F.col("forward_return"), "median_return"
    )
    return decile_stats.join(medians, group_keys, "left")


def compute_factor_correlations(scores: Ranking, returns: DataFrame) -> DataFrame:
    """Compute the monthly Spearman correlation between each factor and the next month's return."""
    pairs = (
        with_first_stage_rank(scores)
        .rows.join(returns, MONTH_KEY, "left")
        .unpivot(
            [*MONTH_KEY, "forward_return"],
            [*FACTORS, "first_stage_rank"],
            "factor",
            "value",
        )
    )
    return rank_correlations(
        pairs, ["month_start", "factor"], "value", "forward_return"
    )
