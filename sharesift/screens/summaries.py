"""Valuation rollups and company fact sheets that give context to screen results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import percent_of
from sharesift.functions.text import to_number
from sharesift.history.snapshots import latest_snapshots
from sharesift.history.statements import get_latest_statements
from sharesift.operators.frames import join_with_suffixes
from sharesift.operators.joins import null_safe_join
from sharesift.operators.medians import exact_medians
from sharesift.operators.ranking import Ranking
from sharesift.screens.first_stage import (
    FACTORS,
    FIGURES,
    select_top_ranked,
    with_rank_sum,
)
from sharesift.settings import DEFAULT_SCREEN

DIMENSIONS = ("index_name", "sector")
GROUPING_SETS = {
    "index_sector": DIMENSIONS,
    "index": ("index_name",),
    "sector": ("sector",),
    "all": (),
}


def build_valuation_rollup(
    companies: DataFrame, universe: DataFrame, size: int = DEFAULT_SCREEN.size
) -> DataFrame:
    """Aggregate size, value and quality metrics by index and sector, with subtotals and a grand total."""
    market = Ranking.of(
        companies.select("ticker", "sector", *FIGURES).join(
            universe.drop("name"), "ticker", "left"
        )
    )
    shortlisted = select_top_ranked(with_rank_sum(market), size).select(
        "ticker", "list_pos"
    )
    group_cols = ["grain", *DIMENSIONS]
    profit = F.col("operating_profit")
    ev = F.col("enterprise_value")
    is_pooled = profit.isNotNull() & (ev > 0)
    pooled_yield = percent_of(
        F.sum(F.when(is_pooled, profit)), F.sum(F.when(is_pooled, ev))
    )
    totals = (
        _expand_grouping_sets(
            market.rows.join(F.broadcast(shortlisted), "ticker", "left")
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("companies"),
            F.count("list_pos").alias("shortlisted"),
            F.sum("market_cap_m").alias("total_cap_m"),
            pooled_yield.alias("pooled_yield"),
        )
    )
    factor_values = _expand_grouping_sets(market.rows).unpivot(
        group_cols, list(FACTORS), "factor", "figure"
    )
    medians = (
        exact_medians(factor_values, [*group_cols, "factor"], F.col("figure"), "median")
        .groupBy(*group_cols)
        .pivot("factor", list(FACTORS))
        .max("median")
        .toDF(*group_cols, "median_yield", "median_roce")
    )
    return null_safe_join(totals, medians, group_cols, "left").select(
        *totals.drop("pooled_yield").columns,
        "median_yield",
        "median_roce",
        "pooled_yield",
    )


def join_company_tables(
    universe: DataFrame, history: DataFrame, statements: DataFrame
) -> DataFrame:
    """Inner join the universe, latest snapshots and latest statements on ticker."""
    member_snapshots = join_with_suffixes(universe, latest_snapshots(history), "ticker")
    return join_with_suffixes(
        member_snapshots, get_latest_statements(statements), "ticker"
    )


def build_fact_sheets(
    universe: DataFrame, history: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return each company's key facts and the position of its price within the 52-week range."""
    bounds = F.transform(
        F.split("week52_range", "/"), lambda bound: to_number(F.trim(bound))
    )
    high = F.get("sides", 0)
    low = F.get("sides", 1)
    price = F.col("price_p")
    is_valid_range = (F.array_size("sides") == 2) & (high >= low) & (low > 0)
    return (
        join_company_tables(universe, history, statements)
        .withColumn("sides", bounds)
        .select(
            "ticker",
            "name_x",
            "name_y",
            "index_name",
            "snapshot_ts",
            "sector",
            price,
            "fiscal_year",
            to_number(F.col("turnover")).alias("turnover"),
            F.when(is_valid_range, high).alias("high_p"),
            F.when(is_valid_range, low).alias("low_p"),
            F.when(
                is_valid_range & (price > 0), F.try_divide(price - low, high - low)
            ).alias("range_position"),
        )
    )


def _expand_grouping_sets(companies: DataFrame) -> DataFrame:
    """Emit one row per company and grouping set, with nulls for dimensions outside the set."""
    grouping_keys = (
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in DIMENSIONS
            ),
        )
        for grain, group_cols in GROUPING_SETS.items()
    )
    return companies.select(
        F.inline(F.array(*grouping_keys)), *companies.drop(*DIMENSIONS).columns
    )
