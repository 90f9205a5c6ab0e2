"""Detect manual edits in legacy reports by recomputing their derived fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.finance import (
    analyst_score,
    earnings_yield,
    enterprise_value,
    recorded_score,
    total,
)
from sharesift.functions.text import to_count
from sharesift.schemas import RATING_COUNTS
from sharesift.settings import DEFAULT_SCREEN, ScreenConfig
from sharesift.sources.old_reports import get_field, parse_report_number

TOLERANCE = 1e-6
REPORTED_NUMERIC_FIELDS = (
    *(
        "market_cap_m",
        "total_liabilities",
        "cash",
        "operating_profit",
        "enterprise_value",
        "earnings_yield",
    ),
    *("value_rank", "quality_rank", "rank_sum", "first_stage_rank"),
    *("analyst_score", "analyst_rank", "blend_score", "final_rank"),
)


def audit_reports(
    reports: DataFrame, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Count checked and failed records for each parsed report and derived field.

    Each field is recomputed from reported values, so one edit does not cascade through all later checks.
    A report's ``scoring_mode`` is inferred as the mode that matches more of its analyst scores.
    """
    record = F.col("record")
    report_window = Window.partitionBy("file_id")
    rating_counts = [to_count(get_field(record, name)) for name in RATING_COUNTS]
    recorded_matches = F.count_if(F.col("score_text") == F.col("joined")).over(
        report_window
    )
    weighted_matches = F.count_if(F.col("analyst_score") == F.col("summed")).over(
        report_window
    )
    reported = (
        reports.select("file_id", F.explode("records").alias("record"))
        .select(
            "file_id",
            get_field(record, "ticker").alias("ticker"),
            get_field(record, "analyst_score").alias("score_text"),
            recorded_score(rating_counts, screen.analyst_weights).alias("joined"),
            analyst_score(rating_counts, screen.analyst_weights).alias("summed"),
            *(
                parse_report_number(get_field(record, name)).alias(name)
                for name in REPORTED_NUMERIC_FIELDS
            ),
        )
        .withColumn(
            "scoring_mode",
            F.when(recorded_matches > weighted_matches, "recorded").otherwise(
                "weighted"
            ),
        )
    )

    def average_rank(name: str, order: Column) -> Column:
        window = report_window.orderBy(order)
        return F.when(
            F.isnotnull(name), (F.rank().over(window) + F.count("*").over(window)) / 2
        )

    is_recorded = F.col("scoring_mode") == "recorded"
    recorded_rank, weighted_rank = (
        average_rank(name, F.desc(name)) for name in ("score_text", "analyst_score")
    )
    recomputed = {
        "enterprise_value": enterprise_value(
            *map(F.col, ("market_cap_m", "total_liabilities", "cash"))
        ),
        "earnings_yield": earnings_yield(
            F.col("operating_profit"), F.col("enterprise_value")
        ),
        "rank_sum": total("value_rank", "quality_rank"),
        "analyst_score": F.col("summed"),
        "analyst_rank": F.when(is_recorded, recorded_rank).otherwise(weighted_rank),
        "blend_score": total("analyst_rank", "first_stage_rank"),
        "final_rank": average_rank("blend_score", F.asc_nulls_last("blend_score")),
    }
    mismatches = {
        name: F.abs(F.col(name) - expected) > TOLERANCE
        for name, expected in recomputed.items()
    }
    text_mismatch = F.col("score_text") != F.col("joined")
    mismatches["analyst_score"] = F.when(is_recorded, text_mismatch).otherwise(
        mismatches["analyst_score"]
    )
    return (
        reported.select(
            "file_id",
            "scoring_mode",
            "ticker",
            F.array(*mismatches.values()).alias("verdicts"),
        )
        .select("*", F.posexplode("verdicts").alias("check", "fails"))
        .groupBy(
            "file_id",
            F.lit(list(mismatches))[F.col("check")].alias("check_name"),
            "scoring_mode",
        )
        .agg(
            F.count("fails").alias("checked"),
            F.count_if("fails").alias("failed"),
            F.min(F.when(F.col("fails"), F.col("ticker"))).alias("first_ticker"),
        )
    )
