"""Tests for ingesting saved pages, batches and old reports, and for salvaging rejected pages."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sharesift.operators.frames import create_small_df
from sharesift.pages.salvage import salvage_figures, salvage_quarantined_pages
from sharesift.plans.imports import (
    import_old_reports,
    ingest_page_folder,
    unite_snapshot_batches,
)
from sharesift.quality.queries import old_report_audit
from sharesift.schemas import (
    CAPTURES,
    RATING_COUNTS,
    REJECTS,
    REPORT_FIELDS,
    SAVED_PAGES,
    SCREEN_HISTORY,
    QUARANTINED_PAGES,
    UNIVERSE,
)
from sharesift.settings import Settings
from sharesift.sources.old_reports import HEADER, parse_reports
from sharesift.sources.page_folder import page_path
from sharesift.sources.store import TableStore
from tests.builders import (
    FILLER_TABLE,
    CrawlBuilder,
    company_page,
    make_dataframe,
    members_page,
    ratings_page,
    write_inputs,
)
from tests.compare import assert_rows_equal

# A synthetic row in the old report format.
REPORT_ROW = {
    "row_pos": "0",
    "ticker": "AAA",
    "name": '"The ""A""\tGroup"',
    "stamp_ns": "1528877729144248000",
    "activity": '"two\nlines"',
    "market_cap_m": "180",
    "total_liabilities": "30",
    "cash": "10",
    "operating_profit": "20",
    "enterprise_value": "200",
    "earnings_yield": "10.0",
    "first_stage_rank": "12.0",
    "analyst_rank": "3.0",
    "blend_score": "15.0",
    "final_rank": "1.0",
}


@pytest.fixture
def settings(tmp_path):
    return Settings(store=str(tmp_path / "store"), run_id="first")


def save(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def report(*row_overrides):
    rows = [{**REPORT_ROW, **overrides} for overrides in row_overrides]
    lines = ["\t".join(row.get(field, "") for field in REPORT_FIELDS) for row in rows]
    return "\n".join([HEADER, *lines, ""])


def test_page_ingestion_is_lossless_and_idempotent(spark, tmp_path, settings):
    pages = {
        "https://market.example/members/A&B.": members_page("É") + "\r\n",
        "https://market.example/figures/ *~%2F+_[x]?{y}:𝒳": "",
        "_" + "long/." * 100: "\ufeff\0",
    }
    pages_df = create_small_df(spark, "url string, html string", pages.items())
    paths_df = pages_df.select(page_path(F.col("url")), "html")
    folder = save(tmp_path / "~my pages", dict(paths_df.collect()))
    ingest_page_folder(spark, folder, settings)
    summary_df = ingest_page_folder(spark, folder, replace(settings, run_id="second"))
    assert_rows_equal(
        summary_df.select("kind", "table_count"),
        [("members", 2), ("figures", 0), ("other", 0)],
    )
    assert_rows_equal(
        TableStore(spark, settings.store).read(SAVED_PAGES), pages.items()
    )


def test_numbers_batches_by_filename_and_reports_schema_drift(
    spark, tmp_path, settings
):
    folder = save(tmp_path / "batches", {"_SUCCESS": ""})
    pq.write_table(
        pa.table({"roce": ["0.25", None], "seq": [2, 2]}), f"{folder}/2024.parquet"
    )
    pq.write_table(
        pa.table({"seq": [1], "roce": [0.5], "cap": [9]}), f"{folder}/2023.parquet"
    )
    union_df = unite_snapshot_batches(spark, folder, settings)
    assert_rows_equal(
        union_df, [(1, 0.5, 9, 1), (2, 0.25, None, 2), (2, None, None, 2)]
    )
    assert_rows_equal(
        TableStore(spark, settings.store).read("batch_column_changes"),
        [
            (2, "roce", "retyped", "double", "string"),
            (2, "cap", "lost", "bigint", None),
        ],
    )


def test_imports_valid_reports_once_and_rejects_invalid_files_entirely(
    spark, tmp_path, settings
):
    valid_report = report({}, {"ticker": "BBB", "name": "007", "roce_pct": "1e-05"})
    invalid_reports = {
        "wrong_header": valid_report.replace("Epic", "Code"),
        "wrong_field_count": valid_report + "1\tCCC\n",
        "bad_value": report({"ticker": "OK"}, {"stamp_ns": "1.52888E+18"}),
        "no_records": report(),
        "repeated_ticker": report({}, {}),
    }
    files = {
        "2018/june.txt": valid_report,
        "a copy.tsv": "\ufeff" + valid_report.replace("\n", "\r\n"),
        "notes.md": "x",
    }
    folder = save(
        tmp_path / "reports",
        files | {f"{reason}.txt": text for reason, text in invalid_reports.items()},
    )
    store = TableStore(spark, settings.store)

    snapshot_ts = datetime(2018, 6, 13, 8, 15, 29, 144248)
    assert_rows_equal(
        import_old_reports(spark, folder, settings).select(
            "ticker", "name", "snapshot_ts", "roce_pct"
        ),
        [
            ("AAA", 'The "A"\tGroup', snapshot_ts, None),
            ("BBB", "007", snapshot_ts, 1e-5),
        ],
    )
    rejects_df = store.read(REJECTS).select(
        F.regexp_extract("url", r"(\w+)\.txt", 1), "reason"
    )
    assert_rows_equal(rejects_df, [(reason, reason) for reason in invalid_reports])

    save(tmp_path / "reports", {"2018/july.txt": report({"ticker": "NEW"})})
    assert (
        import_old_reports(spark, folder, replace(settings, run_id="second")).count()
        == 1
    )
    assert_rows_equal(
        store.read(SCREEN_HISTORY).select("ticker"), [("AAA",), ("BBB",), ("NEW",)]
    )


def test_parses_quoted_fields(spark):
    content = (
        '\ufeffh\n\n"a""b"c"d\t x"y\\\t""\t\r\t"two\r\nlines"\r\n\r\n\t"never\tclosed\n'
    )
    files_df = create_small_df(
        spark, "file_id int, content string", [(1, content), (2, None)]
    )
    records = [
        ['a"bc"d', ' x"y\\', None, "\r", "two\r\nlines"],
        [None, "never\tclosed\n"],
    ]
    parsed_df = parse_reports(files_df).select("records", "reason")
    assert_rows_equal(parsed_df, [(records, "wrong_header"), (None, "unreadable")])


def test_audit_detects_edited_figures_and_scoring_mode(spark, tmp_path):
    def make_row(ticker, buy_count, score, rank, **overrides):
        counts = {**dict.fromkeys(RATING_COUNTS, "0"), "buy_count": buy_count}
        ranks = {
            "analyst_rank": str(rank),
            "blend_score": str(12 + rank),
            "final_rank": str(rank),
        }
        return {
            "ticker": ticker,
            "analyst_score": score,
            **counts,
            **ranks,
            **overrides,
        }

    recorded = report(
        make_row("A", "9", "999000", 1), make_row("B", "10", "101010000", 2)
    )
    edited = report(
        make_row("A", "9", "27", 1, cash="11"),
        make_row("B", "10", "30.0", 2, cash="inf"),
    )
    files = [
        {"file_id": n, "content": text}
        for n, text in enumerate([recorded, edited, recorded, "cut off"])
    ]
    audit_df = old_report_audit(spark, write_inputs(tmp_path, saved_reports=files))
    assert_rows_equal(
        audit_df.groupBy("file_id", "scoring_mode").count(),
        [(0, "recorded", 7), (1, "weighted", 7)],
    )
    assert_rows_equal(
        audit_df.where("failed > 0").drop("scoring_mode"),
        [(1, "enterprise_value", 1, 1, "A"), (1, "analyst_rank", 2, 2, "A")],
    )


def test_salvage_finds_moved_tables_and_misspelt_labels(spark):
    # The misspellings are synthetic test data.
    misspelt_html = company_page(profits=[7]).replace("Reporting date", "Reportng Date")
    crawl = (
        CrawlBuilder()
        .add("company", "FINE", company_page())
        .add("company", "CONSENT", FILLER_TABLE)
    )
    crawl.add(
        "company",
        "MOVED",
        FILLER_TABLE + company_page(12, [5, 6]).replace("ROCE (%)", "Roce"),
    )
    crawl.add(
        "company", "TYPO", misspelt_html.replace("Operating Profit", "Operating costs")
    )
    crawl.add("ratings", "FINE", FILLER_TABLE + ratings_page(4, 0, 0, 0, 0))
    tickers = [
        {"ticker": ticker} for ticker in ("FINE", "CONSENT", "MOVED", "TYPO", "ABSENT")
    ]
    salvaged_df = salvage_figures(
        make_dataframe(spark, UNIVERSE, tickers), make_dataframe(spark, CAPTURES, crawl)
    )
    filtered_df = salvaged_df.where(
        F.col("column_name").isin("roce_pct", "operating_profit")
        | (F.col("likeness") < 1)
        | (F.col("value") == "4")
    )
    assert_rows_equal(
        filtered_df.select("ticker", "table_idx", "column_name", "period", "value"),
        [
            ("MOVED", 4, "roce_pct", None, "12"),
            ("MOVED", 10, "operating_profit", "2024", "5"),
            ("MOVED", 10, "operating_profit", "2023", "6"),
            ("TYPO", 9, "reporting_date", "2024", "31 Dec 2024"),
            ("FINE", 9, "buy_count", "Current", "4"),
        ],
    )


def test_salvage_deduplicates_quarantined_pages_and_matches_renamed_labels(spark):
    # The malformed pages are synthetic test data.
    renamed_html = FILLER_TABLE + company_page(12).replace(
        "ROCE (%)", "Return on capital (%):"
    )
    crawl = (
        CrawlBuilder()
        .add("company", "A", renamed_html)
        .add("company", "A", renamed_html)
    )
    crawl.add("company", "A", FILLER_TABLE + company_page(15), days=30).add(
        "company", "B", None
    )
    crawl.add(
        "ratings",
        "A",
        ratings_page(0, 0, 6, 0, 0, consensus="Buy").replace("Hold", "NEUTRAL"),
    )
    crawl.add("members", "L", company_page(99))
    pages_df = make_dataframe(
        spark,
        QUARANTINED_PAGES,
        [{**row, "reject_id": row["capture_id"]} for row in crawl],
    )
    salvaged_df = salvage_quarantined_pages(pages_df).where(
        "column_name IN ('roce_pct', 'hold_count') AND value != '0'"
    )
    assert_rows_equal(
        salvaged_df.select("reject_id", "ticker", "column_name", "value"),
        [
            (0, "A", "roce_pct", "12"),
            (2, "A", "roce_pct", "15"),
            (4, "A", "hold_count", "6"),
        ],
    )
