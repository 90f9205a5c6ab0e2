"""Variants of the first-stage screen. Each takes the output of ``first_stage.company_figures``."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.finance import earnings_yield, percent_of, total
from sharesift.functions.text import to_number
from sharesift.history.statements import PERIOD_KEY, deduplicate_periods
from sharesift.operators.lineage import materialize
from sharesift.operators.ranking import (
    SortOrder,
    Ranking,
    estimate_ranks,
    largest_first,
    smallest_first,
)
from sharesift.screens.first_stage import (
    FACTORS,
    FIGURES,
    RANKS,
    select_top_ranked,
    with_first_stage_rank,
    with_rank_sum,
)
from sharesift.settings import DEFAULT_SCREEN

# Banks and insurers hold customer funds as liabilities, so their enterprise value is not meaningful.
FINANCIAL_SECTORS = ("Lending & Deposits", "Risk Cover")
FIVE_FACTORS = {
    "value_rank": largest_first("earnings_yield"),
    "quality_rank": largest_first("roce_pct"),
    "income_rank": largest_first("dividend_yield_pct"),
    "book_rank": smallest_first("price_to_book"),
    "gearing_rank": smallest_first("net_gearing_pct"),
}


def build_investable_shortlist(
    companies: DataFrame,
    universe: DataFrame,
    as_of_date: Column,
    size: int = DEFAULT_SCREEN.size,
    min_market_cap_m: float = 100,
    max_age_days: int = 90,
    excluded_sectors: Sequence[str] = FINANCIAL_SECTORS,
) -> DataFrame:
    """Shortlist non-financial index members that meet the market cap and data freshness thresholds.

    Ranks are recomputed over the eligible companies; ``market_rank`` is the rank before filtering.
    """
    market = Ranking.of(companies.select("ticker", "sector", "snapshot_ts", *FIGURES))
    eligible = (
        with_first_stage_rank(with_rank_sum(market))
        .rows.dropna(subset=list(FACTORS))
        .where(
            (F.col("market_cap_m") >= min_market_cap_m)
            & (F.col("enterprise_value") > 0)
        )
        .where(F.col("sector").isNull() | ~F.col("sector").isin(*excluded_sectors))
        .where(F.datediff(as_of_date, F.to_date("snapshot_ts")) <= max_age_days)
        .join(universe, "ticker")
        .select(
            "ticker",
            "index_name",
            *FACTORS,
            F.col("first_stage_rank").alias("market_rank"),
        )
    )
    top_ranked = select_top_ranked(with_rank_sum(Ranking.of(eligible)), size)
    return top_ranked.select(
        "ticker", "list_pos", "index_name", *FACTORS, *RANKS, "market_rank"
    )


def select_top_per_group(
    companies: DataFrame, group_col: str, top_n: int = 5
) -> DataFrame:
    """Rank companies within each group, such as a sector, and return the top ``top_n`` per group.

    ``<group_col>_size`` counts all companies in the group, including those that cannot be ranked.
    """
    position_col = f"{group_col}_pos"
    size_col = f"{group_col}_size"
    rank_col = f"{group_col}_rank"
    classified = companies.select("ticker", group_col, *FACTORS).dropna(
        subset=group_col
    )
    top_ranked = (
        with_rank_sum(
            Ranking.of(classified, within=[group_col]).count(**{size_col: "ticker"})
        )
        .where(F.col("rank_sum").isNotNull())
        .top(top_n, "rank_sum", "ticker", rank_col, position_col)
    )
    return top_ranked.rows.select(
        "ticker",
        group_col,
        F.col(position_col).cast("int"),
        size_col,
        *FACTORS,
        "value_rank",
        "quality_rank",
        rank_col,
    )


def sweep_factor_weights(
    companies: DataFrame, size: int = DEFAULT_SCREEN.size, steps: int = 10
) -> DataFrame:
    """Build a shortlist for each pair of integer value and quality weights that sum to ``steps``."""
    weight = F.col("value_weight")
    scores = (
        with_rank_sum(Ranking.of(companies.select("ticker", *FACTORS)))
        .rows.dropna(subset="rank_sum")
        .withColumn("value_weight", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn(
            "score",
            weight * F.col("value_rank") + (steps - weight) * F.col("quality_rank"),
        )
    )
    ranking_by_weight = Ranking.of(
        scores.select(weight, "ticker", "score"), within=["value_weight"]
    )
    shortlists = ranking_by_weight.top(
        size, "score", "ticker", rank="weighted_rank", position="list_pos"
    ).rows
    times_listed = F.count("*").over(Window.partitionBy("ticker")).cast("int")
    return shortlists.select(
        weight,
        "ticker",
        "list_pos",
        "score",
        "weighted_rank",
        times_listed.alias("times_listed"),
    )


def build_mean_earnings_shortlist(
    companies: DataFrame,
    statements: DataFrame,
    size: int = DEFAULT_SCREEN.size,
    min_periods: int = 3,
) -> DataFrame:
    """Build the shortlist using mean operating profit over all stored periods instead of the latest."""
    profits = statements.select(
        *PERIOD_KEY, to_number(F.col("operating_profit")).alias("profit")
    )
    mean_profits = (
        deduplicate_periods(profits)
        .groupBy("ticker")
        .agg(
            F.count("profit").cast("int").alias("periods"),
            F.avg("profit").alias("mean_profit"),
        )
        .where(F.col("periods") >= min_periods)
    )
    mean_yield = percent_of(F.col("mean_profit"), F.col("enterprise_value")).alias(
        "mean_yield"
    )
    eligible = companies.join(mean_profits, "ticker").select(
        *mean_profits.columns, mean_yield, "roce_pct"
    )
    scored = with_rank_sum(Ranking.of(eligible), cheapness="mean_yield")
    return select_top_ranked(scored, size).drop("roce_pct", "rank_sum")


def rank_by_factors(
    companies: DataFrame, factors: Mapping[str, SortOrder] = FIVE_FACTORS
) -> DataFrame:
    """Rank companies by the sum of their factor ranks, excluding those with a missing factor."""
    complete_rows = companies.select(
        "ticker", *(order.column for order in factors.values())
    ).dropna()
    return (
        Ranking.of(complete_rows)
        .rank(**factors)
        .derive(rank_sum=total(*factors))
        .rank(overall_rank=smallest_first("rank_sum"))
        .rows.select("ticker", *factors, "rank_sum", "overall_rank")
    )


def compare_infinite_yield_ranks(companies: DataFrame) -> DataFrame:
    """Compare ranks when a zero enterprise value gives an infinite yield versus the default null."""
    profit = F.col("operating_profit")
    ev = F.col("enterprise_value")
    yields = companies.select(
        "ticker",
        "roce_pct",
        earnings_yield(profit, ev, on_zero="null").alias("usual_yield"),
        earnings_yield(profit, ev, on_zero="infinity").alias("open_yield"),
    )
    ranked = (
        Ranking.of(yields)
        .rank(
            usual_value_rank=largest_first("usual_yield"),
            value_rank=largest_first("open_yield"),
            quality_rank=largest_first("roce_pct"),
        )
        .derive(
            usual_sum=total("usual_value_rank", "quality_rank"),
            rank_sum=total("value_rank", "quality_rank"),
        )
        .rank(
            usual_rank=smallest_first("usual_sum"),
            first_stage_rank=smallest_first("rank_sum"),
        )
    )
    yield_kind = (
        F.when(F.col("open_yield").isNull(), "missing")
        .when(F.col("open_yield") == math.inf, "plus_infinity")
        .when(F.col("open_yield") == -math.inf, "minus_infinity")
        .otherwise("finite")
    )
    rank_shift = F.col("first_stage_rank") - F.col("usual_rank")
    return ranked.rows.select(
        "ticker",
        yield_kind.alias("yield_kind"),
        "value_rank",
        "first_stage_rank",
        rank_shift.alias("rank_shift"),
    )


def estimate_market_ranking(companies: DataFrame) -> DataFrame:
    """Estimate every company's value rank, quality rank and rank sum without a global sort."""
    sort_orders = {
        "value_rank_estimate": largest_first("earnings_yield"),
        "quality_rank_estimate": largest_first("roce_pct"),
    }
    estimated = estimate_ranks(
        materialize(companies.select("ticker", *FACTORS)), **sort_orders
    )
    return estimated.withColumn("rank_sum_estimate", total(*sort_orders))
