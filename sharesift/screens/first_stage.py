"""First stage of the screen: rank by earnings yield and by return on capital, then sum the ranks.

A company missing one factor is still ranked on the other, but its rank sum is null. It sorts
last and is only shortlisted when too few companies have both factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import earnings_yield, enterprise_value, total
from sharesift.functions.text import to_number
from sharesift.history.snapshots import latest_snapshots
from sharesift.history.statements import get_latest_statements
from sharesift.operators.frames import move_columns_first
from sharesift.operators.ranking import Ranking, largest_first, smallest_first
from sharesift.settings import DEFAULT_SCREEN, ScreenConfig

VALUATION_ITEMS = ("total_liabilities", "cash", "operating_profit")
FIGURES = (
    "market_cap_m",
    "roce_pct",
    "operating_profit",
    "enterprise_value",
    "earnings_yield",
)
FACTORS = ("earnings_yield", "roce_pct")
RANKS = ("value_rank", "quality_rank", "first_stage_rank")


def with_valuation_items(statements: DataFrame) -> DataFrame:
    """Parse the three statement line items used for valuation as numbers."""
    return statements.withColumns(
        {item: to_number(F.col(item)) for item in VALUATION_ITEMS}
    )


def with_valuation(
    companies: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Add ``enterprise_value`` and ``earnings_yield``, using the index list's market cap."""
    ev_expr = enterprise_value(
        F.col("market_cap_m"), F.col("total_liabilities"), F.col("cash")
    )
    yield_expr = earnings_yield(
        F.col("operating_profit"), F.col("enterprise_value"), screen.on_zero
    )
    return companies.withColumn("enterprise_value", ev_expr).withColumn(
        "earnings_yield", yield_expr
    )


def company_figures(
    history: DataFrame, statements: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Inner join each ticker's latest snapshot and latest statement, and add the valuation columns."""
    latest_statements = with_valuation_items(get_latest_statements(statements))
    return with_valuation(
        latest_snapshots(history).join(latest_statements, "ticker"), screen
    )


def with_rank_sum(ranking: Ranking, cheapness: str = "earnings_yield") -> Ranking:
    """Add ``value_rank``, ``quality_rank`` and their sum."""
    return ranking.rank(
        value_rank=largest_first(cheapness), quality_rank=largest_first("roce_pct")
    ).derive(rank_sum=total("value_rank", "quality_rank"))


def with_first_stage_rank(ranking: Ranking) -> Ranking:
    """Add ``first_stage_rank`` by ranking ``rank_sum`` in ascending order."""
    return ranking.rank(first_stage_rank=smallest_first("rank_sum"))


def with_list_position(ranking: Ranking) -> Ranking:
    """Add ``list_pos``, a 1-based row number ordered by ``rank_sum`` with ticker as the tie-breaker."""
    return ranking.number("list_pos", ["rank_sum", "ticker"])


def select_top_ranked(ranking: Ranking, size: int) -> DataFrame:
    """Return the top ``size`` companies with their rank and position in the full ranking."""
    top_ranked = ranking.top(
        size, "rank_sum", "ticker", rank="first_stage_rank", position="list_pos"
    )
    return move_columns_first(top_ranked.rows, *ranking.within, "ticker", "list_pos")


def shortlist(
    history: DataFrame, statements: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Return the top ``screen.size`` companies across the whole market."""
    companies = company_figures(history, statements, screen)
    ranking = Ranking.of(
        companies.select("ticker", "name", "sector", "snapshot_ts", *FIGURES)
    )
    return select_top_ranked(with_rank_sum(ranking), screen.size)


def market_ranking(
    history: DataFrame, statements: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Return every company with its ranks and position, ordered by ``list_pos``."""
    companies = company_figures(history, statements, screen).select(
        "ticker", "sector", *FIGURES
    )
    ranked = with_list_position(
        with_first_stage_rank(with_rank_sum(Ranking.of(companies)))
    )
    return ranked.ordered_by("list_pos").select(
        "ticker", "list_pos", "sector", *FIGURES, *RANKS
    )
