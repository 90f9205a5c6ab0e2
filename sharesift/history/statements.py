"""Transformations on stored financial statements. Line items are strings, and rows may be duplicated."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import percent_of
from sharesift.functions.text import to_day, to_number
from sharesift.operators.frames import keep_columns, array_to_columns
from sharesift.operators.joins import null_safe_join
from sharesift.operators.lineage import materialize_and_count
from sharesift.operators.selection import first_per_key
from sharesift.operators.sequences import Sequences, following, running_min, running_sum
from sharesift.schemas import (
    TABLE_SCHEMAS,
    STATEMENT_ITEMS,
    STATEMENT_LINES,
    STATEMENTS,
)

PERIOD_KEY = ["ticker", "period_pos"]
REPORTING_DATE_KEY = ["ticker", "reporting_date"]
STATEMENT_COLUMNS = TABLE_SCHEMAS[STATEMENTS].names


def get_latest_statements(statements: DataFrame) -> DataFrame:
    """Return each ticker's row with the lowest ``period_pos``, the leftmost period on the source page."""
    return first_per_key(statements, ["ticker"], ["period_pos"])


def deduplicate_periods(statements: DataFrame) -> DataFrame:
    """Deduplicate by ticker and period. Rows with the same key are assumed to be identical."""
    return first_per_key(statements, PERIOD_KEY, PERIOD_KEY)


def drop_empty_statements(statements: DataFrame) -> DataFrame:
    """Drop rows where all line items are null."""
    return statements.dropna(how="all", subset=list(STATEMENT_ITEMS))


def parse_numeric_items(statements: DataFrame, item_cols: Collection[str]) -> DataFrame:
    """Parse the given line item columns as doubles; invalid values become null."""
    parsed_df = statements.withColumn(
        "_numbers", F.transform(F.array(*item_cols), to_number)
    )
    return keep_columns(
        array_to_columns(parsed_df.drop(*item_cols), F.col("_numbers"), item_cols),
        statements.columns,
    )


def convert_cells(statements: DataFrame) -> DataFrame:
    """Parse each cell independently. ``bad`` lists the ``column_name`` and ``text`` of each parse failure."""
    deduped_df = deduplicate_periods(
        drop_empty_statements(keep_columns(statements, STATEMENT_COLUMNS))
    )
    typed_df = parse_numeric_items(
        deduped_df.withColumn("texts", F.array(*STATEMENT_LINES)), STATEMENT_ITEMS
    )
    typed_df = typed_df.withColumn("reporting_date", to_day(F.col("reporting_date")))
    parse_errors = (
        F.expr(
            f"CASE WHEN {name} IS NULL AND texts[{i}] IS NOT NULL"
            f" THEN named_struct('column_name', '{name}', 'text', texts[{i}]) END"
        )
        for i, name in enumerate(STATEMENT_LINES)
    )
    return typed_df.withColumn("bad", F.array_compact(F.array(*parse_errors))).drop(
        "texts"
    )


def merge_statements(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert incoming statements by ticker and reporting date, retaining unmatched existing rows.

    Periods are renumbered with incoming rows first. ``merge_action`` marks each row as ``updated``,
    ``inserted`` or ``kept``.
    """
    incoming = keep_columns(incoming, STATEMENT_COLUMNS)
    existing_keys = (
        existing.select(*REPORTING_DATE_KEY)
        .distinct()
        .withColumn("merge_action", F.lit("updated"))
    )
    retained_df = null_safe_join(
        deduplicate_periods(existing),
        incoming.select(*REPORTING_DATE_KEY),
        REPORTING_DATE_KEY,
        "anti",
    )
    merged_df, row_count = materialize_and_count(
        null_safe_join(incoming, existing_keys, REPORTING_DATE_KEY, "left")
        .fillna({"merge_action": "inserted"})
        .unionByName(retained_df.withColumn("merge_action", F.lit("kept")))
        .withColumn("is_kept", F.col("merge_action") == "kept")
    )
    periods = Sequences.fit(merged_df, "ticker", ["is_kept", "period_pos"], row_count)
    numbered_df = periods.scan(merged_df, position=running_sum(F.lit(1)))
    renumbered_df = numbered_df.withColumn(
        "period_pos", (F.col("position") - 1).cast("int")
    )
    return renumbered_df.drop("is_kept", "position")


def compute_period_growth(statements: DataFrame) -> DataFrame:
    """Compute operating margin, period-over-period growth and consecutive periods of rising profit."""
    periods = Sequences.fit(statements, "ticker", ["period_pos"])
    turnover = F.col("turnover")
    profit = F.col("operating_profit")
    deduped_df = deduplicate_periods(
        statements.select(
            *PERIOD_KEY,
            "fiscal_year",
            to_number(turnover).alias("turnover"),
            to_number(profit).alias("operating_profit"),
        )
    )
    prior_period = F.col("earlier")
    paired_df = periods.scan(
        deduped_df, earlier=following(F.struct("period_pos", turnover, profit))
    )
    paired_df = paired_df.withColumn(
        "earlier",
        F.when(prior_period.period_pos - 1 == F.col("period_pos"), prior_period),
    )
    streak_break_pos = F.when(profit > prior_period.operating_profit, None).otherwise(
        F.col("period_pos")
    )
    return periods.scan(
        paired_df, rise_began=running_min(streak_break_pos).backward()
    ).select(
        *deduped_df.columns,
        _percent_of_positive(profit, turnover).alias("margin_pct"),
        _growth(turnover, prior_period.turnover).alias("turnover_growth_pct"),
        _growth(profit, prior_period.operating_profit).alias("profit_growth_pct"),
        (F.col("rise_began") - F.col("period_pos")).alias("rising_periods"),
    )


def _percent_of_positive(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, percent_of(numerator, denominator))


def _growth(current: Column, prior: Column) -> Column:
    return _percent_of_positive(current - prior, prior)
