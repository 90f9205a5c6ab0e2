"""Tests that jobs send pages to Python workers in small Arrow batches. All pages are synthetic."""

from __future__ import annotations

import pytest

from sharesift.pages import queries
from sharesift.sources import html
from tests.builders import FILLER_TABLE, CrawlBuilder, company_page, write_inputs
from tests.compare import assert_rows_equal

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TICKERS = [f"T{n:02}" for n in range(40)]


@pytest.fixture(autouse=True)
def little_memory(spark, configure, monkeypatch):
    """Use one shuffle partition, unset the Arrow batch size, and make the parser fail on batches over 4 MB."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(MAX_BATCH_BYTES_KEY, "64m")
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    original_parse = html._parse_batches

    def parse_with_size_limit(positions, batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"{batch.nbytes} bytes of pages at once")
            yield from original_parse(positions, [batch])

    monkeypatch.setattr(html, "_parse_batches", parse_with_size_limit)


def write_large_page_inputs(folder, page):
    """Write inputs in which every company has the given page, padded to 250 kB."""
    crawl = CrawlBuilder()
    for ticker in TICKERS:
        crawl.add("company", ticker, page.ljust(250_000))
    return write_inputs(
        folder, captured_pages=crawl, share_universe=[{"ticker": t} for t in TICKERS]
    )


def test_session_batch_size_is_not_overridden(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, "1m")
    html.with_tables(spark.range(1).selectExpr("'' AS html"))
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"


def test_statement_items_are_parsed_in_small_batches(spark, tmp_path):
    items = queries.all_statement_items(
        spark, write_large_page_inputs(tmp_path, company_page())
    )
    profits = items.where("label = 'Operating Profit'").select("ticker", "value")
    assert_rows_equal(profits, [(ticker, "10") for ticker in TICKERS])


def test_rejected_pages_are_salvaged_in_small_batches(spark, tmp_path):
    figures = queries.rejected_page_salvage(
        spark, write_large_page_inputs(tmp_path, FILLER_TABLE + company_page())
    )
    profits = figures.where("column_name = 'operating_profit'").select(
        "ticker", "table_idx", "value"
    )
    assert_rows_equal(profits, [(ticker, 10, "10") for ticker in TICKERS])


def test_statement_labels_are_parsed_in_small_batches(spark, tmp_path):
    labels = queries.statement_label_union(
        spark, write_large_page_inputs(tmp_path, company_page())
    )
    result = labels.select("column_pos", "first_ticker", "companies")
    assert_rows_equal(
        result, [(position, "T00", len(TICKERS)) for position in range(4)]
    )
