"""Data quality checks for the stored financial statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import total
from sharesift.functions.text import to_number
from sharesift.history.statements import (
    REPORTING_DATE_KEY,
    PERIOD_KEY,
    parse_numeric_items,
)
from sharesift.operators.selection import first_per_key
from sharesift.schemas import STATEMENT_ITEMS

# Maps each balance sheet total to its line items and their signs.
ACCOUNTING_IDENTITIES = {
    "total_non_current_assets": {
        "tangible_assets": 1,
        "intangible_assets": 1,
        "investments": 1,
    },
    "total_assets": {
        "total_non_current_assets": 1,
        "inventory": 1,
        "receivables": 1,
        "cash": 1,
        "other_current_assets": 1,
    },
    "total_liabilities": {
        "short_term_liabilities": 1,
        "long_term_liabilities": 1,
        "other_liabilities": 1,
    },
    "net_assets": {"total_assets": 1, "total_liabilities": -1},
    "total_equity": {"net_assets": 1},
}


def find_inconsistent_totals(
    statements: DataFrame, tolerance_m: float = 3
) -> DataFrame:
    """Return totals that differ from the sum of their line items by more than the rounding tolerance.

    Checks with a null term are skipped, but null inventory counts as zero because financial firms have none.
    """
    items = sorted(
        {
            item
            for total_name, terms in ACCOUNTING_IDENTITIES.items()
            for item in (total_name, *terms)
        }
    )
    parsed = parse_numeric_items(statements.select(*PERIOD_KEY, *items), items)
    checks = (
        F.struct(
            F.lit(total_name).alias("check_name"),
            F.col(total_name).alias("stated"),
            total(*(sign * F.col(item) for item, sign in terms.items())).alias(
                "computed"
            ),
        )
        for total_name, terms in ACCOUNTING_IDENTITIES.items()
    )
    return (
        parsed.fillna({"inventory": 0.0})
        .select(*PERIOD_KEY, F.inline(F.array(*checks)))
        .where(F.abs(F.col("stated") - F.col("computed")) > tolerance_m)
        .distinct()
    )


def find_restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return line items whose stored and incoming numeric values differ for the same reporting date."""

    def pack_items_by_date(statements: DataFrame, output_col: str) -> DataFrame:
        dated = statements.where(F.col("reporting_date").isNotNull())
        deduplicated = first_per_key(dated, REPORTING_DATE_KEY, ["period_pos"])
        return deduplicated.select(
            *REPORTING_DATE_KEY, F.array(*STATEMENT_ITEMS).alias(output_col)
        )

    old = F.col("stored_value")
    new = F.col("page_value")
    return (
        pack_items_by_date(stored, "stored_value")
        .join(pack_items_by_date(incoming, "page_value"), REPORTING_DATE_KEY)
        .where(old != new)
        .withColumn("item", F.lit(list(STATEMENT_ITEMS)))
        .select(*REPORTING_DATE_KEY, F.inline(F.arrays_zip("item", old, new)))
        .where(old != new)
        .withColumns({"stored_value": to_number(old), "page_value": to_number(new)})
        .where(old != new)
        .withColumn("difference", new - old)
    )
