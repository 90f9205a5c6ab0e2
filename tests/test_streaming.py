"""Tests that streaming jobs match batch results regardless of arrival order and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sharesift.catalog import entry_points, get_reference_sql
from sharesift.operators.frames import create_small_df
from sharesift.schemas import CAPTURES, HISTORY, RATINGS, STATEMENTS
from sharesift.settings import Settings
from sharesift.sources.store import TableStore
from sharesift.streaming import sinks
from sharesift.streaming.screen import SHORTLIST_HISTORY
from tests.builders import CrawlBuilder, add_input_file, company_page, figures_page
from tests.compare import assert_matches_sql, assert_rows_equal, connect
from tests.messy_market import write_messy_market

STREAMED_TABLES = {
    "stream_index_figures": CAPTURES,
    "stream_fundamentals_snapshot": CAPTURES,
    "stream_statement_refresh": CAPTURES,
    "stream_fetch_health": CAPTURES,
    "stream_retry_sessions": CAPTURES,
    "stream_latest_snapshot": HISTORY,
    "stream_screen_refresh": HISTORY,
    "stream_consensus_changes": RATINGS,
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return Path(write_messy_market(tmp_path_factory.mktemp("market"), seed=1))


@pytest.fixture
def stop_after_the_second_batch_has_written(monkeypatch):
    """Simulate a worst-case crash: the second batch is committed to the store but not to Spark's checkpoint."""
    original_mark = TableStore._mark

    def mark_then_fail(self, folder, action, run_id):
        original_mark(self, folder, action, run_id)
        if run_id == sinks.batch_run_id(1):
            monkeypatch.undo()
            raise RuntimeError("stopped")

    monkeypatch.setattr(TableStore, "_mark", mark_then_fail)


@pytest.mark.usefixtures("stop_after_the_second_batch_has_written")
@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, market, tmp_path, name, table
):
    job = entry_points()[name]
    data_dir = str(tmp_path)
    settings = Settings(store=str(tmp_path / "store"), files_per_batch=1)
    rows = pq.read_table(market / f"{table}.parquet")
    shuffled_indices = Random(6).sample(range(len(rows)), len(rows))
    add_input_file(
        tmp_path, STATEMENTS, pq.read_table(market / f"{STATEMENTS}.parquet")
    )
    add_input_file(tmp_path, table, rows.take(shuffled_indices[0::3]))
    add_input_file(tmp_path, table, rows.take(shuffled_indices[1::3]))
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, data_dir, settings)
    add_input_file(tmp_path, table, rows.take(shuffled_indices[2::3]))
    assert_matches_sql(
        job(spark, data_dir, settings), connect(market), get_reference_sql(name)
    )

    if name == "stream_screen_refresh":
        batch_counts_df = (
            TableStore(spark, settings.store)
            .read(SHORTLIST_HISTORY)
            .groupBy("batch_id")
            .count()
        )
        assert_rows_equal(batch_counts_df, [(0, 30), (1, 30), (2, 30)])


@pytest.mark.parametrize(
    "name", ["stream_retry_sessions", "stream_fundamentals_snapshot"]
)
def test_late_rows_merge_across_midnight_without_reading_unrelated_partitions(
    spark, tmp_path, name
):
    job = entry_points()[name]
    settings = Settings(store=str(tmp_path / "store"))
    midnight = 15 * 3600
    crawl = CrawlBuilder().add("figures", "L", figures_page(A=1), seconds=midnight - 60)
    for seconds in (midnight - 100, midnight + 110, 10 * 86_400):
        crawl.add("company", "A", None, 503, seconds=seconds)
        crawl.add("company", "A", company_page(), seconds=seconds)
    add_input_file(tmp_path, CAPTURES, crawl)
    job(spark, str(tmp_path), settings)

    crawl.add("company", "A", company_page(), seconds=midnight + 10)
    crawl.add("figures", "L", figures_page(A=2), seconds=midnight - 1)
    add_input_file(tmp_path, CAPTURES, crawl[-2:])
    with corrupt_files_during_stream(
        tmp_path.glob("store/*/*/day=2025-03-13/*.parquet"), job
    ):
        result = job(spark, str(tmp_path), settings)
    assert_matches_sql(result, connect(tmp_path), get_reference_sql(name))


def test_late_rating_finds_adjacent_ratings_without_reading_unrelated_partitions(
    spark, tmp_path
):
    job = entry_points()["stream_consensus_changes"]
    settings = Settings(store=str(tmp_path / "store"))
    consensus_by_month = {
        1: "Sell",
        2: "Hold",
        9: "Buy",
        10: "Hold",
        12: "Sell",
        5: "Buy",
    }
    ratings = [
        {
            "rating_id": month,
            "ticker": "A",
            "fetched_at": datetime(2024, month, 9),
            "consensus": consensus,
        }
        for month, consensus in consensus_by_month.items()
    ]
    add_input_file(tmp_path, RATINGS, ratings[:-1])
    job(spark, str(tmp_path), settings)

    add_input_file(tmp_path, RATINGS, ratings[-1:])
    unrelated_files = (
        path
        for n in (1, 10, 12)
        for path in tmp_path.glob(f"store/*/*/month=2024-{n:02}-01/*.parquet")
    )
    with corrupt_files_during_stream(unrelated_files, job):
        result = job(spark, str(tmp_path), settings)
    assert_rows_equal(
        result.select("rating_id", "notches"), [(2, 2), (5, 2), (10, -2), (12, -2)]
    )


def corrupt_files_during_stream(paths, job):
    """Return a patch that corrupts the files while the job's stream runs, so reading any of them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents

    def drain_with_corrupt_files(*args):
        for path, content in original_contents.items():
            path.write_bytes(bytes(len(content)))
        sinks.drain(*args)
        for path, content in original_contents.items():
            path.write_bytes(content)

    return patch(f"{job.__module__}.drain", drain_with_corrupt_files)


def test_keyed_table_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_UNFOLDED_BATCHES", 2)
    table = sinks.KeyedTable(TableStore(spark, str(tmp_path)), "t", ["key"])
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1), ("c", 2)],
        [("b", 9)],
    ]
    for batch_id in (0, 1, 2, 1, 3):
        table.upsert(
            create_small_df(spark, "key string, value int", batches[batch_id]), batch_id
        )
    assert len(table.store.live_versions("t")) == 2
    assert_rows_equal(table.read(), [("a", 3), ("b", 9), ("c", 1), ("c", 2)])
