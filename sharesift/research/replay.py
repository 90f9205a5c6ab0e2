"""Point-in-time replay of the screen at each historical month end, without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.clock import month_start
from sharesift.functions.text import to_day
from sharesift.history.snapshots import RECENCY_ORDER
from sharesift.operators.frames import union_by_name, nullify_non_finite
from sharesift.operators.ranking import Ranking
from sharesift.operators.selection import first_per_key, last_per_key
from sharesift.screens.first_stage import (
    FACTORS,
    VALUATION_ITEMS,
    with_rank_sum,
    with_valuation,
    with_valuation_items,
)
from sharesift.settings import DEFAULT_SCREEN, ScreenConfig

MONTH_KEY = ["month_start", "ticker"]
# Assumed delay between a statement's reporting date and its publication.
PUBLICATION_LAG_DAYS = 90


def build_point_in_time_figures(
    history: DataFrame, statements: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Return each company's figures as of month end, for every month that has a snapshot.

    Values are forward-filled indefinitely, so once a ticker appears it is present in all later months.
    Both inputs are first deduplicated by ticker and month to bound the window partition size.
    """
    history_with_month = nullify_non_finite(history).withColumn(
        "since", month_start(F.col("snapshot_ts"))
    )
    monthly_snapshots = last_per_key(
        history_with_month, ["ticker", "since"], RECENCY_ORDER
    ).select(
        "ticker", "since", F.struct("seq", "market_cap_m", "roce_pct").alias("snapshot")
    )
    publication_month = month_start(
        F.date_add(to_day(F.col("reporting_date")), PUBLICATION_LAG_DAYS)
    )
    published = statements.withColumn("since", publication_month)
    monthly_statements = with_valuation_items(
        first_per_key(published, ["ticker", "since"], ["period_pos"])
    ).select(
        "ticker", "since", F.struct("period_pos", *VALUATION_ITEMS).alias("statement")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("since")
    intervals = union_by_name(
        [monthly_snapshots, monthly_statements.where(F.col("since").isNotNull())]
    ).select(
        "ticker",
        "since",
        F.lead("since").over(ticker_window).alias("until"),
        F.last("snapshot", ignorenulls=True).over(ticker_window).alias("snapshot"),
        F.min("statement").over(ticker_window).alias("statement"),
    )
    all_months = (
        history_with_month.select("since")
        .distinct()
        .agg(F.collect_list("since"))
        .scalar()
    )
    months_in_interval = F.filter(
        "months",
        lambda month: (month >= F.col("since"))
        & (F.isnull("until") | (month < F.col("until"))),
    )
    monthly_figures = (
        intervals.dropna(subset=["snapshot", "statement"])
        .withColumn("months", all_months)
        .select(
            F.explode(months_in_interval).alias("month_start"),
            "ticker",
            "snapshot.*",
            "statement.*",
        )
    )
    return with_valuation(monthly_figures, screen).select(
        *MONTH_KEY, "seq", "period_pos", *FACTORS
    )


def compute_monthly_scores(
    history: DataFrame, statements: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> Ranking:
    """Add per-month value and quality ranks and their sum to the output of ``build_point_in_time_figures``."""
    return with_rank_sum(
        Ranking.of(
            build_point_in_time_figures(history, statements, screen), ["month_start"]
        )
    )
