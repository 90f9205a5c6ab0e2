"""Tests for cuckoo filters and the line deduplication index."""

from __future__ import annotations

import numpy as np
import pytest

from sharesift.llm.cuckoo import CuckooFilter, ShardedFilters
from sharesift.llm.expected_sql import KEPT_LINES_SQL
from sharesift.llm.lines import LineIndex, CommonLineRule, dedup_lines
from sharesift.llm.queries import kept_lines
from sharesift.operators.joins import BROADCAST_BYTES_KEY
from tests.compare import assert_matches_sql, assert_rows_equal, sorted_rows
from tests.llm.texts import database, documents, prose

FOOTER = "All rights reserved."


def collect_texts(cleaned):
    return sorted_rows(cleaned.select("row.doc_id", "text"))


def test_cuckoo_filter_removes_only_requested_keys():
    retained_keys, removed_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo = CuckooFilter(
        bytes(CuckooFilter.of(np.concatenate([retained_keys, removed_keys])))
    )
    before = ShardedFilters({1: bytes(cuckoo)}, shards=2)
    assert (
        before.contain(1, removed_keys).all()
        and before.contain(1, absent_keys).mean() < 0.001
    )
    assert not before.contain(0, removed_keys).any()
    cuckoo.remove(removed_keys)
    after = ShardedFilters({1: bytes(cuckoo)}, shards=2)
    assert (
        after.contain(1, retained_keys).all()
        and after.contain(1, removed_keys).mean() < 0.001
    )


def test_cuckoo_filter_add_fails_when_full():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100)
    assert not CuckooFilter.of(keys[:5]).add(keys[5:])


def test_sample_documents_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        kept_lines(spark, medium_dir), database(medium_dir), KEPT_LINES_SQL
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_edge_cases_match_reference_sql(spark, tmp_path, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    long_text = "\n".join(FOOTER if n % 2 else prose(n, 5) for n in range(40_000))
    unicode_lines = ["É" * 20, "é" * 20, "😀" * 19, f" {FOOTER}"]
    rows = [
        *[
            (1, f" \t{FOOTER.upper()}\x0b\r\nown\n\n{FOOTER}\n"),
            (2, FOOTER),
            (2, FOOTER),
            (3, long_text),
        ],
        *[
            (2, f"same id\n{FOOTER}"),
            (9, f"{FOOTER}\n{FOOTER}"),
            (None, FOOTER),
            (10, None),
            (11, ""),
        ],
        *[
            (20, "\n".join(unicode_lines)),
            (21, "\n".join(unicode_lines)),
            (22, "\n".join(unicode_lines[1:3])),
        ],
    ]
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        kept_lines(spark, str(tmp_path)), database(documents=docs), KEPT_LINES_SQL
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    lines = [prose(n, 6) for n in range(300)]
    first_batch = [(n, f"{FOOTER}\n{lines[0]}\nown {n}") for n in range(3)]
    second_batch = [(n, "\n".join(lines)) for n in range(3, 7)]
    docs = documents(spark, first_batch + second_batch)
    initial_index = LineIndex.empty(spark, CommonLineRule(shards=2)).insert(
        documents(spark, first_batch)
    )
    initial_index.insert(documents(spark, first_batch[:1] + second_batch)).save(
        str(tmp_path)
    )
    index_after_insert = LineIndex.load(spark, str(tmp_path))
    assert collect_texts(index_after_insert.clean(docs)) == collect_texts(
        dedup_lines(docs)
    )

    index_after_delete = index_after_insert.delete(
        spark.createDataFrame([(2,), (6,), (6,), (99,)], "doc_id bigint")
    )
    assert_rows_equal(
        index_after_delete.clean(docs.where("doc_id NOT IN (2, 6)")).select(
            "row.doc_id", "text"
        ),
        [
            (0, f"{FOOTER}\nown 0"),
            (1, f"{FOOTER}\nown 1"),
            (3, ""),
            (4, ""),
            second_batch[2],
        ],
    )
    empty_index = index_after_delete.delete(docs)
    assert (
        not any(any(row["filter"]) for row in empty_index.filters.collect())
        and empty_index.counts.isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
