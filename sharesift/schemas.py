"""Schemas of the stored tables, and mappings from column names to source page labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names mapped to the exact headers and labels on the source sites, including misspellings.
LIST_FIGURES = {
    "market_cap_m": "MarketCap (m)",
    "shares_m": "Shares in issue (m)",
    "index_pe": "P/E ratio",
    "index_yield_pct": "Dividend Yield %",
}
LEFT_BLOCK = {
    "price_p": "Latest Share Price (p)",
    "page_market_cap_m": "Market Capitalisation (m)",
    "page_shares_m": "Share in issue (m)",
    "pe_ratio": "P/E Ratio",
    "dividend_p": "Total dividends per share (p)",
    "dividend_yield_pct": "Dividend Yield (%)",
    "dividend_cover": "Dividend cover (x)",
    "nav_p": "NAV per share (p)",
    "eps_p": "Earning per share (p)",
    "week52_range": "52 week high / low",
}
PROFILE = {
    "sector": "Sector",
    "activity": "Activites",
}
RIGHT_BLOCK = {
    "net_gearing_pct": "Net Gearing (%)",
    "gross_gearing_pct": "Gross Gearing (%)",
    "debt_ratio": "Debt Ratio",
    "debt_to_equity": "Debt-to-Equity Ratio",
    "assets_to_equity": "Assets / Equity Ratio",
    "cash_to_equity": "Cash / Equity Ratio",
    "price_to_book": "Price to book value",
    "roce_pct": "ROCE (%)",
    "eps_growth_pct": "EPS Growth (%)",
    "dps_growth_pct": "DPS Growth (%)",
}
STATEMENT_ITEMS = {
    "tangible_assets": "Tangible assets",
    "intangible_assets": "Intangible asssets and goodwill",
    "investments": "Investments and other non-current assets",
    "total_non_current_assets": "Total non-current assets",
    "inventory": "Inventory / Work in progress",
    "receivables": "Trade and other receivables",
    "cash": "Cash and Equivalents",
    "other_current_assets": "Other current assets and asset held for resale",
    "total_assets": "Total of all ASSETS",
    "short_term_liabilities": "Short term liabilities",
    "long_term_liabilities": "Long term liabilities",
    "other_liabilities": "Other liabilites / pension etc",
    "total_liabilities": "Total of all LIABILITIES",
    "net_assets": "Net assets",
    "share_capital": "Share Capital",
    "minority_interests": "Minority Interests",
    "retained_earnings": "Retained earnings",
    "share_premium": "Share premium account",
    "other_equity": "Other Equity",
    "total_equity": "Total EQUITY",
    "operating_cash_flow": "Cash from operating activities",
    "cash_flow_before_financing": "Cashflow before financing",
    "cash_change": "Increase / Decrease in Cash",
    "turnover": "Turnover",
    "cost_of_sales": "Cost of sales",
    "gross_profit": "Gross Profit",
    "operating_profit": "Operating Profit",
    "pre_tax_profit": "Pre-Tax profit",
    "net_profit": "Profit / Loss for the year",
}
STATEMENT_LINES = {"reporting_date": "Reporting date", **STATEMENT_ITEMS}
RATING_COUNTS = {
    "buy_count": "Buy",
    "overweight_count": "Overweight",
    "hold_count": "Hold",
    "underweight_count": "Underweight",
    "sell_count": "Sell",
}
RATING_LINES = {**RATING_COUNTS, "consensus": "Consensus"}
RATING_PERIODS = {"3m": "3 Months Ago", "1m": "1 Month Ago", "now": "Current"}
TICKER_HEADER = "Epic"
NAME_LABEL = "Name"

COMPANY_DETAILS = {**LEFT_BLOCK, **PROFILE, **RIGHT_BLOCK}
TEXT_DETAILS = ("week52_range", *PROFILE)
SNAPSHOT_FIGURES = tuple(
    name for name in (*LIST_FIGURES, *COMPANY_DETAILS) if name not in TEXT_DETAILS
)

# The 76 screen report fields in output order, mapped to their legacy report headers.
REPORT_FIELDS = {
    "row_pos": "",
    "ticker": "Epic",
    "name": "Name",
    "market_cap_m": "MarketCap (m)",
    "shares_m": "Shares inissue (m)",
    "index_yield_pct": "DividendYield %",
    "stamp_ns": "date",
    **LEFT_BLOCK,
    "sector": "Sector",
    "activity": "Activity",
    **RIGHT_BLOCK,
    "fiscal_year": "Year",
    **STATEMENT_LINES,
    "enterprise_value": "EntVal",
    "earnings_yield": "Cheepness",
    "value_rank": "Cheepness rank",
    "quality_rank": "Quality rank",
    "rank_sum": "Magic score",
    "first_stage_rank": "Magic rank",
    **RATING_LINES,
    "analyst_score": "Analyst Rating",
    "analyst_rank": "Analyst rank",
    "blend_score": "MyScore",
    "final_rank": "Myscore rank",
}

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(names: Iterable[str], data_type: DataType) -> dict[str, DataType]:
    """Map each column name to the same data type, for use with ``build_schema``."""
    return dict.fromkeys(names, data_type)


INDEX_SOURCES = "index_sources"
CAPTURES = "captured_pages"
UNIVERSE = "share_universe"
HISTORY = "fundamentals_history"
STATEMENTS = "yearly_statements"
RATINGS = "rating_history"
SCREEN_HISTORY = "screen_history"
PAST_SCREENS = "past_screens"
SAVED_REPORTS = "saved_reports"
SAVED_PAGES = "saved_pages"
REJECTS = "rejects"
QUARANTINED_PAGES = "rejected_pages"

TABLE_SCHEMAS = {
    INDEX_SOURCES: build_schema(source_id=LONG, index_code=TEXT, index_name=TEXT),
    CAPTURES: build_schema(
        capture_id=LONG, url=TEXT, fetched_at=TIMESTAMP, http_status=INT, html=TEXT
    ),
    UNIVERSE: build_schema(ticker=TEXT, name=TEXT, index_name=TEXT),
    HISTORY: build_schema(
        seq=LONG,
        ticker=TEXT,
        name=TEXT,
        snapshot_ts=TIMESTAMP,
        **columns_of_type(LIST_FIGURES, DOUBLE),
        **{name: TEXT if name in TEXT_DETAILS else DOUBLE for name in COMPANY_DETAILS},
    ),
    STATEMENTS: build_schema(
        ticker=TEXT,
        period_pos=INT,
        fiscal_year=INT,
        **columns_of_type(STATEMENT_LINES, TEXT),
    ),
    RATINGS: build_schema(
        rating_id=LONG,
        ticker=TEXT,
        fetched_at=TIMESTAMP,
        **columns_of_type(RATING_LINES, TEXT),
    ),
    SCREEN_HISTORY: build_schema(
        ticker=TEXT,
        name=TEXT,
        snapshot_ts=TIMESTAMP,
        sector=TEXT,
        market_cap_m=DOUBLE,
        roce_pct=DOUBLE,
        operating_profit=DOUBLE,
        enterprise_value=DOUBLE,
        value_rank=DOUBLE,
        quality_rank=DOUBLE,
        first_stage_rank=DOUBLE,
        consensus=TEXT,
        final_rank=DOUBLE,
    ),
    SAVED_REPORTS: build_schema(file_id=LONG, folder=TEXT, content=TEXT),
    SAVED_PAGES: build_schema(url=TEXT, html=TEXT),
    REJECTS: build_schema(
        run_id=TEXT, stage=TEXT, page_key=TEXT, url=TEXT, reason=TEXT
    ),
    QUARANTINED_PAGES: build_schema(
        reject_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
}
TABLE_SCHEMAS[PAST_SCREENS] = StructType(
    [StructField("row_id", LONG), *TABLE_SCHEMAS[SCREEN_HISTORY]]
)

# Sequence columns that record each table's append order.
SEQUENCE_COLUMNS = {HISTORY: "seq"}
# Partition columns that the store uses for appended runs, with the SQL expressions that derive them.
PARTITION_COLUMNS = {
    HISTORY: {"snapshot_month": "100 * year(snapshot_ts) + month(snapshot_ts)"}
}
