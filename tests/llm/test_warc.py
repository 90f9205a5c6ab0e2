"""Tests for WARC serialization, indexing and write/read round trips."""

from __future__ import annotations

import gzip
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from sharesift.llm.expected_sql import ARCHIVED_PAYLOADS_SQL
from sharesift.llm.queries import archived_payloads
from sharesift.llm.warc import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from sharesift.llm.warc_format import coalesce_ranges
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import database, prose, table

# Synthetic text that mimics the boundary between two WARC records.
TEXT_WITH_WARC_HEADER = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    *[
        (5, "http://a.example/5", "é" * 50),
        (2, "http://a.example/2", "é" * 50),
        (9, None, "é" * 50),
    ],
    *[
        (2, "http://a.example/2", "é" * 50),
        (3, "http://a.example/3", "x" * 99),
        (4, "", "x" * 99),
    ],
    *[
        (6, f"http://a.example/{TEXT_WITH_WARC_HEADER}", TEXT_WITH_WARC_HEADER),
        (7, "u", None),
        (0, "u", ""),
        (8, "u", prose(0, 900_000)),
    ],
]


def pages(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "with space"
    write_archives(
        pages(spark, [*PAGES, (None, "u", "é" * 50)]), str(path), file_bytes=1000
    )
    return path


def test_payloads_round_trip_and_large_duplicates_become_revisit_records(spark, folder):
    records = resolve_revisits(
        read_records(read_index(spark, str(folder)), str(folder))
    )
    expected = [
        (n, (html or "").encode(), 2 if n in (5, 9) else None) for n, _, html in PAGES
    ]
    assert_rows_equal(
        records.select("page_id", "payload", "refers_to"),
        [*expected, (None, "é".encode() * 50, 2)],
    )


def test_index_byte_ranges_cover_complete_records(spark, folder):
    index = {row.page_id: row for row in read_index(spark, str(folder)).collect()}
    response, revisit, injected = (
        gzip.decompress(
            (folder / "archives" / row.file).read_bytes()[row.offset :][: row.length]
        ).decode()
        for row in (index[3], index[5], index[6])
    )
    header, _, block = response.partition("\r\n\r\n")
    assert header.startswith("WARC/1.1\r\nWARC-Type: response") and block.endswith(
        "x" * 99 + "\r\n\r\n"
    )
    assert (
        f"Content-Length: {len(block) - 4}" in header
        and index[3].digest == sha256(b"x" * 99).hexdigest()
    )
    assert (
        "WARC-Refers-To-Target-URI: http://a.example/2" in revisit
        and "é" not in revisit
    )
    assert "WARC-Target-URI: http://a.example/a%0D%0A" in injected


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    index = write_archives(
        pages(spark, [(n, "u", prose(n, 50)) for n in range(30)]), str(tmp_path)
    )
    corrupt_entry = index.where("page_id = 7").first()
    with (tmp_path / "archives" / corrupt_entry.file).open("r+b") as archive:
        archive.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        archive.write(b"corrupted for the test")
    intact_records = read_records(index.where("page_id <> 7"), str(tmp_path))
    expected = [(n, prose(n, 50).encode()) for n in range(30) if n != 7]
    assert_rows_equal(intact_records.select("page_id", "payload"), expected)
    with pytest.raises(PythonException):
        read_records(index, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (12, 20), (30, 40), (40, 70), (70, 200)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=50)) == [
        ranges[:2],
        ranges[2:4],
        ranges[4:],
    ]


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_archived_payloads_match_reference_sql(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = archived_payloads(spark, str(tmp_path))
    assert_matches_sql(
        actual, database(pages=pages(spark, rows)), ARCHIVED_PAYLOADS_SQL
    )
