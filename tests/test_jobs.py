"""Tests for the tables that jobs write to the store, including after failures and reruns."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.pages.queries import all_company_figures
from sharesift.plans import backfill, maintain
from sharesift.research.queries import monthly_screen_replay, shortlist_turnover
from sharesift.schemas import (
    CAPTURES,
    HISTORY,
    REJECTS,
    SCREEN_HISTORY,
    STATEMENTS,
    UNIVERSE,
)
from sharesift.settings import Settings
from sharesift.sources.store import TableStore
from sharesift.steps.pages import drop_column_at
from sharesift.steps.tables import latest_snapshot
from sharesift.streaming.screen import stream_latest_snapshot
from tests import builders
from tests.builders import (
    CrawlBuilder,
    company_page,
    figures_page,
    members_page,
    ratings_page,
)
from tests.compare import assert_rows_equal, sorted_rows

OLD_SNAPSHOT = {
    "seq": 41,
    "ticker": "OLD",
    "snapshot_ts": datetime(2024, 1, 1),
    "sector": "Freight",
    "market_cap_m": 1000.0,
    "roce_pct": 1.0,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def crawl():
    pages = CrawlBuilder()
    pages.add("members", "BIG", members_page("AAA", "BBB", "LOST"))
    pages.add("members", "MID", members_page("BBB", "CCC", "OLD"))
    pages.add("figures", "BIG", figures_page(AAA=1000, BBB=999, LOST=5))
    pages.add("figures", "MID", figures_page(BBB=100, CCC=200))
    for ticker, roce in (("AAA", 10), ("BBB", 30), ("CCC", 20), ("OLD", 99)):
        pages.add("company", ticker, company_page(roce, profits=(10, 8)))
    for ticker, buy_count in (("AAA", 9), ("BBB", 5), ("OLD", 1)):
        pages.add("ratings", ticker, ratings_page(buy_count, 0, 0, 0, 0))
    return pages.add("company", "AAA", None, status=503, hours=1)


@pytest.fixture
def data_dir(tmp_path, crawl):
    return builders.write_inputs(
        tmp_path / "inputs",
        index_sources=[
            {"source_id": i, "index_code": code, "index_name": code.lower()}
            for i, code in enumerate(["BIG", "MID", "DOWN"])
        ],
        captured_pages=crawl,
        share_universe=[
            {"ticker": ticker, "name": f"{ticker} plc", "index_name": index}
            for ticker, index in (
                ("AAA", "big"),
                ("CCC", "big"),
                ("X", "big"),
                ("Y", "down"),
            )
        ],
        fundamentals_history=[{**OLD_SNAPSHOT, "seq": 40}, OLD_SNAPSHOT],
        yearly_statements=[
            {
                "ticker": "AAA",
                "period_pos": i,
                "reporting_date": f"31 Dec {2023 - i}",
                "turnover": "5",
            }
            for i in range(2)
        ],
    )


@pytest.fixture
def settings(tmp_path):
    return Settings(store=str(tmp_path / "store"), run_id="monday")


@pytest.fixture
def store(spark, settings):
    return TableStore(spark, settings.store)


def fail_each_write_once_before_commit(monkeypatch):
    """Fail the first attempt of each write after its files are on disk; return the set of failed writes."""
    original_mark = TableStore._mark
    failed_writes = set()

    def fail_first_attempt(self, folder, action, run_id):
        write_key = Path(folder).parent.name, run_id
        if write_key not in failed_writes:
            failed_writes.add(write_key)
            raise SimulatedCrash(write_key)
        original_mark(self, folder, action, run_id)

    monkeypatch.setattr(TableStore, "_mark", fail_first_attempt)
    return failed_writes


def records(path):
    with open(path, newline="", encoding="utf-8") as report:
        return list(csv.DictReader(report, delimiter="\t"))


def read_report(settings):
    return records(Path(settings.store) / "screen_report.tsv")


def assert_refreshed_once(store, settings):
    index_by_ticker = {
        "AAA": "big",
        "BBB": "big",
        "LOST": "big",
        "CCC": "mid",
        "OLD": "mid",
    }
    assert_rows_equal(store.read(UNIVERSE).drop("name"), index_by_ticker.items())
    snapshots = [
        ("OLD", 1000),
        ("OLD", 1000),
        ("AAA", 1000),
        ("BBB", 999),
        ("BBB", 100),
        ("CCC", 200),
    ]
    assert_rows_equal(
        store.read(HISTORY).select("seq", "ticker", "market_cap_m"),
        [(seq, *row) for seq, row in enumerate(snapshots, 40)],
    )
    assert store.read(STATEMENTS).count() == 8
    assert_rows_equal(
        store.read(SCREEN_HISTORY).select("ticker", "first_stage_rank", "final_rank"),
        [("BBB", 1, 1), ("AAA", 3, 2), ("OLD", 4, 3)],
    )
    assert_rows_equal(
        store.read(REJECTS).select("stage", "page_key"),
        [
            ("members", "DOWN"),
            ("figures", "DOWN"),
            ("details", "LOST"),
            ("statements", "LOST"),
            ("ratings", "CCC"),
        ],
    )
    report = read_report(settings)
    assert list(report[0]) == list(schemas.REPORT_FIELDS)
    assert len(report[0]) == 76
    assert [(row["row_pos"], row["ticker"]) for row in report] == [
        ("0", "BBB"),
        ("1", "AAA"),
        ("2", "OLD"),
    ]
    assert (report[0]["price_p"], report[0]["turnover"]) == ("1250.5", "")


def test_dropping_link_column_preserves_subsequent_columns(spark, tmp_path):
    pages = CrawlBuilder().add(
        "figures", "BIG", builders.html_page({1: builders.html_table(["abcdefghi"])})
    )
    cells = drop_column_at(spark, builders.write_inputs(tmp_path, captured_pages=pages))
    assert_rows_equal(cells.select("col_idx", "text"), enumerate("abcdefhi"))


def test_sliced_replay_writes_one_file_per_month(
    spark, messy_dir, settings, sliced, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    replay = monthly_screen_replay(spark, messy_dir, settings)
    assert len(replay.inputFiles()) == replay.select("month_start").distinct().count()


def test_backfill_batches_read_only_their_day_partitions(
    spark, data_dir, crawl, settings, store, monkeypatch
):
    initial_page_count = len(crawl)
    original_daily_snapshots = backfill.daily_snapshots
    files_per_batch = []
    for day in range(1, 70):
        crawl.add("figures", "BIG", figures_page(AAA=day), days=day)
        crawl.add("company", "AAA", company_page(), days=day)
    builders.add_input_file(Path(data_dir), CAPTURES, crawl[initial_page_count:])

    def fail_on_second_batch(index_sources, captures, site):
        files_per_batch.append(
            captures.select(F.input_file_name()).distinct().collect()
        )
        if len(files_per_batch) == 2:
            raise SimulatedCrash
        return original_daily_snapshots(index_sources, captures, site)

    monkeypatch.setattr(backfill, "daily_snapshots", fail_on_second_batch)
    with pytest.raises(SimulatedCrash):
        backfill.snapshot_backfill(spark, data_dir, settings)
    assert backfill.snapshot_backfill(spark, data_dir, settings).count() == 4 + 69
    assert list(map(len, files_per_batch)) == [31, 31, 31, 8]
    assert all("/day=" in path for files in files_per_batch for (path,) in files)


def test_universe_changes_retain_members_of_unreadable_index(
    spark, data_dir, settings, store
):
    changes = maintain.universe_changes(spark, data_dir, settings)
    new_members = dict.fromkeys(["BBB", "LOST", "OLD"], "joined")
    expected = {**new_members, "CCC": "moved", "X": "left", "Y": "unknown"}
    assert_rows_equal(changes.select("ticker", "change_kind"), expected.items())
    updated_universe = sorted_rows(store.read(UNIVERSE))
    assert [row[0] for row in updated_universe] == [
        "AAA",
        "BBB",
        "CCC",
        "LOST",
        "OLD",
        "Y",
    ]
    rerun_changes = maintain.universe_changes(
        spark, data_dir, replace(settings, run_id="tuesday")
    )
    assert_rows_equal(rerun_changes.select("ticker"), [("Y",)])
    assert sorted_rows(store.read(UNIVERSE)) == updated_universe


def test_statement_upsert_is_idempotent(spark, data_dir, settings, store):
    maintain.statement_upsert(spark, data_dir, settings)
    merged = store.read(STATEMENTS)
    assert_rows_equal(
        merged.where("ticker = 'AAA'").select(
            "period_pos", "reporting_date", "turnover"
        ),
        [(0, "31 Dec 2024", None), (1, "31 Dec 2023", None), (2, "31 Dec 2022", "5")],
    )
    maintain.statement_upsert(spark, data_dir, replace(settings, run_id="tuesday"))
    assert sorted_rows(store.read(STATEMENTS)) == sorted_rows(merged)


def test_compaction_validates_row_counts(spark, data_dir, settings, store, monkeypatch):
    assert_rows_equal(
        maintain.history_compaction(spark, data_dir, settings).select("copies"), [(2,)]
    )
    assert_rows_equal(
        maintain.history_compaction(spark, data_dir, settings).select("copies"), [(1,)]
    )
    (folder,) = store.live_folders(HISTORY)
    assert (Path(folder) / "month_start=2024-01-01").is_dir()
    monkeypatch.setattr(maintain, "compacted", lambda history: history.limit(0))
    with pytest.raises(RuntimeError, match="compaction expected"):
        maintain.history_compaction(spark, data_dir, settings)
    assert_rows_equal(store.read(HISTORY).select("seq"), [(41,)])


def test_bad_cells_are_quarantined(spark, tmp_path, settings, store):
    row = {
        "ticker": "A",
        "period_pos": 0,
        "reporting_date": "31 Feb 2023",
        "cash": "3d",
        "turnover": "1",
    }
    maintain.typed_statements(
        spark, builders.write_inputs(tmp_path, yearly_statements=[row] * 2), settings
    )
    expected = [("A", 0, "reporting_date", "31 Feb 2023"), ("A", 0, "cash", "3d")]
    assert_rows_equal(store.read(maintain.BAD_CELLS), expected)


def test_backfill_processes_only_new_changed_and_requested_days(
    spark, data_dir, crawl, settings, store
):
    def get_last_processed_days():
        latest = store.live_versions(backfill.FINISHED_DAYS)[-1]
        return latest.number, [
            row[0]
            for row in sorted_rows(
                store.read_run(backfill.FINISHED_DAYS, latest.run_id)
            )
        ]

    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    initial_page_count = len(crawl)
    initial_rows = sorted_rows(backfill.snapshot_backfill(spark, data_dir, settings))
    assert (
        sorted_rows(backfill.snapshot_backfill(spark, data_dir, settings))
        == initial_rows
    )
    assert get_last_processed_days() == (1, [monday])

    crawl.add("figures", "BIG", figures_page(AAA=7), days=1).add(
        "company", "AAA", company_page(), days=1
    )
    builders.add_input_file(Path(data_dir), CAPTURES, crawl[initial_page_count:])
    assert (
        backfill.snapshot_backfill(spark, data_dir, settings).count()
        == len(initial_rows) + 1
    )
    assert get_last_processed_days() == (2, [tuesday])

    builders.add_input_file(
        Path(data_dir), CAPTURES, crawl.add("company", "AAA", "consent", days=1.1)[-1:]
    )
    assert (
        sorted_rows(
            backfill.snapshot_backfill(spark, data_dir, settings, again=[monday])
        )
        == initial_rows
    )
    assert get_last_processed_days() == (3, [monday, tuesday])
    rejects = backfill.read_daily_table(store, backfill.DAILY_REJECTS).select(
        "run_day", "reason"
    )
    assert_rows_equal(rejects, [(monday, "missing_page"), (tuesday, "missing_table")])


def test_coverage_summaries_update_incrementally_with_new_and_late_rows(
    spark, data_dir, settings, store
):
    maintain.approx_ticker_coverage(spark, data_dir, settings)
    late_row = {**OLD_SNAPSHOT, "seq": 42, "ticker": ""}
    new_row = {**OLD_SNAPSHOT, "seq": 43, "snapshot_ts": datetime(2024, 2, 9)}
    builders.add_input_file(Path(data_dir), HISTORY, [late_row, new_row])
    coverage = maintain.approx_ticker_coverage(
        spark, data_dir, replace(settings, run_id="tuesday")
    )
    assert_rows_equal(
        coverage.drop("sector"),
        [(date(2024, 1, 1), 3, 2, 2), (date(2024, 2, 1), 1, 1, 2)],
    )
    new_summaries = store.read_run(maintain.COVERAGE_SUMMARIES, "tuesday")
    assert_rows_equal(new_summaries.select("row_count"), [(1,), (1,)])


def test_research_reuses_replay_only_for_same_run_id(spark, messy_dir, tmp_path):
    settings = Settings(store=str(tmp_path / "store"), run_id="study")
    monthly_screen_replay(spark, messy_dir, settings)
    empty_dir = builders.write_inputs(tmp_path, **{HISTORY: [], STATEMENTS: []})
    assert_rows_equal(
        shortlist_turnover(spark, empty_dir, settings),
        shortlist_turnover(spark, messy_dir).collect(),
    )
    assert (
        shortlist_turnover(
            spark, empty_dir, replace(settings, run_id="later")
        ).collect()
        == []
    )
