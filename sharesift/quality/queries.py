"""Entry points for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharesift.pages.companies import get_company_pages, parse_statements
from sharesift.plans.imports import validate_and_deduplicate_reports
from sharesift.quality import reports, snapshots, statements
from sharesift.run import RunContext
from sharesift.schemas import SAVED_REPORTS
from sharesift.settings import DEFAULT_SETTINGS, Settings


def balance_sheet_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stored statements whose totals do not match the sum of their line items."""
    return statements.find_inconsistent_totals(
        RunContext(spark, data_dir, settings).statements
    )


def statement_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stored statement values that differ from the current company pages."""
    run = RunContext(spark, data_dir, settings)
    incoming = parse_statements(
        get_company_pages(run.universe, run.captures, run.site), run.site
    )
    return statements.find_restatements(run.statements, incoming.rows)


def market_cap_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find snapshots whose index list market cap (used by the screen) differs from the company page's."""
    return snapshots.find_market_cap_mismatches(
        RunContext(spark, data_dir, settings).history
    )


def screen_coverage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether the screen ranks each known ticker, with the reason for any exclusion."""
    run = RunContext(spark, data_dir, settings)
    return snapshots.audit_screen_coverage(run.universe, run.history, run.statements)


def snapshot_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find gaps in each company's snapshot history."""
    return snapshots.find_collection_gaps(RunContext(spark, data_dir, settings).history)


def history_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each metric by month to detect a collector that drops or corrupts a column."""
    return snapshots.profile_columns_by_month(
        RunContext(spark, data_dir, settings).history
    )


def ratio_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag ratios in the latest snapshots that are outliers within their sector."""
    return snapshots.find_sector_outliers(RunContext(spark, data_dir, settings).history)


def old_report_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the derived fields of saved reports that pass import validation to detect manual edits."""
    run = RunContext(spark, data_dir, settings)
    valid_reports, _ = validate_and_deduplicate_reports(run.table(SAVED_REPORTS))
    return reports.audit_reports(valid_reports, run.screen)
