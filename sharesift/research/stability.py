"""Measure the month-over-month stability of the ranking and the shortlist.

Each function takes the output of ``replay.compute_monthly_scores``, which has one row per month from a
ticker's first appearance. Adjacent rows are therefore adjacent months, and window partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.operators.ranking import Ranking
from sharesift.operators.selection import top_per_key
from sharesift.research.performance import assign_deciles
from sharesift.research.replay import MONTH_KEY
from sharesift.screens.first_stage import with_list_position
from sharesift.settings import DEFAULT_SCREEN

HOLDINGS_TYPE = (
    "array<struct<month_start:date, ticker:string, list_pos:bigint, held_since:date>>"
)


def turnover(scores: Ranking, size: int = DEFAULT_SCREEN.size) -> DataFrame:
    """Return the companies that ``entered``, ``stayed`` on or ``left`` each month's shortlist."""
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    is_selected = F.col("list_pos") <= size
    was_selected = (F.col("previous_pos") <= size).eqNullSafe(True)
    movement = (
        F.when(is_selected & was_selected, "stayed")
        .when(is_selected, "entered")
        .when(was_selected, "left")
    )
    entry_month_no = F.max(
        F.when(F.col("movement") == "entered", F.col("month_no"))
    ).over(ticker_window)
    return (
        with_list_position(scores)
        .rows.withColumn("previous_pos", F.lag("list_pos").over(ticker_window))
        .withColumns(
            {"month_no": F.row_number().over(ticker_window), "movement": movement}
        )
        .withColumn(
            "months_listed",
            F.col("month_no") - entry_month_no + is_selected.cast("int"),
        )
        .where(F.col("movement").isNotNull())
        .select(*MONTH_KEY, "movement", "list_pos", "previous_pos", "months_listed")
    )


def compute_decile_transitions(scores: Ranking, horizon_months: int = 12) -> DataFrame:
    """Compute transition counts and rates between deciles; a ``to_decile`` of 0 means unranked."""
    month_no = F.year("month_start") * 12 + F.month("month_start")
    horizon_window = (
        Window.partitionBy("ticker")
        .orderBy(month_no)
        .rangeBetween(horizon_months, horizon_months)
    )
    return (
        assign_deciles(scores)
        .select(
            F.col("decile").alias("from_decile"),
            F.max(F.coalesce("decile", F.lit(0)))
            .over(horizon_window)
            .alias("to_decile"),
        )
        .dropna()
        .groupBy("from_decile", "to_decile")
        .agg(F.count("*").alias("cases"))
        .withColumn(
            "from_share",
            F.col("cases") / F.sum("cases").over(Window.partitionBy("from_decile")),
        )
    )


def compute_buffered_holdings(
    scores: Ranking, size: int = DEFAULT_SCREEN.size, buffer: int = 2
) -> DataFrame:
    """Compute monthly holdings, retaining each company until it falls out of the top ``buffer * size``.

    Each month depends on the previous one, so months are aggregated sequentially. Only the top
    ``buffer * size`` companies per month are eligible, which keeps the aggregation small for any market size.
    """
    ranked = scores.rows.select(*MONTH_KEY, "rank_sum").dropna()
    top_ranked = top_per_key(
        ranked, ["month_start"], ["rank_sum", "ticker"], buffer * size, "list_pos"
    )
    candidate = F.struct(
        "month_start", F.col("list_pos").cast("bigint").alias("list_pos"), "ticker"
    )
    monthly_candidates = (
        top_ranked.groupBy("month_start")
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
        .agg(F.sort_array(F.collect_list("candidates")).alias("months"))
    )

    def append_month_holdings(acc: Column, candidates: Column) -> Column:
        def build_sortable_holding(company: Column) -> Column:
            previous_holdings = F.filter(
                F.element_at(acc, -1), lambda holding: holding.ticker == company.ticker
            )
            held_since = F.coalesce(
                F.get(previous_holdings, 0).held_since, company.month_start
            )
            holding = F.struct(
                company.month_start, company.ticker, company.list_pos, held_since
            )
            return F.struct(
                F.size(previous_holdings) == 0,
                company.list_pos,
                holding.alias("holding"),
            )

        incumbents_first = F.sort_array(F.transform(candidates, build_sortable_holding))
        return F.concat(
            acc, F.array(F.slice(incumbents_first, 1, size).holding.cast(HOLDINGS_TYPE))
        )

    monthly_holdings = F.aggregate(
        "months", F.array(F.array().cast(HOLDINGS_TYPE)), append_month_holdings
    )
    return monthly_candidates.select(F.inline(F.flatten(monthly_holdings)))
