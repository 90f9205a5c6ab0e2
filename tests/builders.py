"""Builders for small synthetic pages and tables used in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sharesift import schemas
from sharesift.settings import DEFAULT_SITE

CRAWL_START = datetime(2025, 3, 3, 9)
FILLER_TABLE = "<table><tr><td>menu</td></tr></table>"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.TABLE_SCHEMAS[name]
    )


def add_input_file(folder: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> None:
    """Add one Parquet part file to an input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables and return their directory."""
    for name, rows in tables.items():
        add_input_file(folder, name, rows)
    return str(folder)


def html_table(rows: Iterable[Sequence], header: Sequence = ()) -> str:
    """Render rows as an HTML table with an optional header."""

    def render_row(cells: Sequence, tag: str) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{escape(str(cell))}</{tag}>" for cell in cells)
            + "</tr>"
        )

    header_row = render_row(header, "th") if header else ""
    return f"<table>{header_row}{''.join(render_row(cells, 'td') for cells in rows)}</table>"


def html_page(tables: Mapping[int, str]) -> str:
    """Build an HTML page with each table at its given position, padding gaps with filler tables."""
    return "<html><body>" + "".join(
        tables.get(i, FILLER_TABLE) for i in range(max(tables) + 1)
    )


def members_page(*tickers: str) -> str:
    """Build an index member list page for the given tickers."""
    return html_page(
        {1: html_table([(t, f"{t} plc") for t in tickers], ["Epic", "Name"])}
    )


def figures_page(**market_caps: float) -> str:
    """Build a figures list page from market caps keyed by ticker."""
    rows = [
        (ticker, f"{ticker} plc", f"{cap:,}") for ticker, cap in market_caps.items()
    ]
    return html_page({1: html_table(rows, ["Epic", "Name", "Market Cap (m)"])})


def company_page(
    roce: float = 10, profits: Sequence[float] = (10,), latest_year: int = 2024
) -> str:
    """Build a company page with one period per profit, latest first, and zero liabilities and cash."""
    years = [latest_year - i for i in range(len(profits))]
    statement_rows = [
        ["Reporting date", *(f"31 Dec {year}" for year in years)],
        ["Operating Profit", *profits],
        ["Total of all LIABILITIES", *[0] * len(years)],
        ["Cash and Equivalents", *[0] * len(years)],
    ]
    return html_page(
        {
            2: html_table([("Name", "Some plc"), ("Sector", "Freight")]),
            3: html_table([("Latest Share Price (p)", "1,250.5", "ROCE (%)", roce)]),
            9: html_table(statement_rows, ["Figures", *years]),
        }
    )


def ratings_page(*counts: int | str, consensus: str = "Hold") -> str:
    """Build a ratings page with the given counts in the current period and zeros in earlier periods."""
    current = zip(schemas.RATING_LINES.values(), [*counts, consensus], strict=True)
    rows = [(label, 0, 0, value) for label, value in current]
    return html_page({8: html_table(rows, ["", *schemas.RATING_PERIODS.values()])})


class CrawlBuilder(list):
    """A list of page capture rows that assigns sequential capture ids."""

    def add(
        self,
        kind: str,
        key: str,
        html: str | None,
        status: int | None = 200,
        **offset: float,
    ) -> CrawlBuilder:
        """Add a capture fetched at ``CRAWL_START + timedelta(**offset)``."""
        self.append(
            {
                "capture_id": len(self),
                "url": DEFAULT_SITE.template(kind).replace("{}", key),
                "fetched_at": CRAWL_START + timedelta(**offset),
                "http_status": status,
                "html": html,
            }
        )
        return self
