"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharesift.llm.decontamination import (
    MatchConfig,
    align,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import documents, prose, table

BENCHMARK_ITEMS = {n: prose(f"item {n}", 40) for n in range(12)}
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def within(seed, passage):
    return f"{prose(seed, 60)} {passage} {prose(-seed, 60)}"


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_matches_reference_smith_waterman(item, passage):
    scores = defaultdict(int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (2 if item_token == passage_token else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    assert align(np.array(item), np.array(passage))[0] == max(scores.values())


@pytest.mark.parametrize("block_bytes", [1000, 10**6])
def test_detects_verbatim_edited_and_partial_copies_but_not_short_quotes(
    spark, block_bytes
):
    words = {n: text.split() for n, text in BENCHMARK_ITEMS.items()}
    passages = {
        1: BENCHMARK_ITEMS[1].upper().replace(" ", ", "),
        2: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words[2])),
        3: " ".join(
            f"{word} well" if i % 5 == 0 else word
            for i, word in enumerate(words[3])
            if i % 7
        ),
        4: " ".join(words[4][10:24]),
        5: " ".join(words[5][:7]),
        6: " ".join(reversed(words[6])),
    }
    docs = documents(
        spark, [(n, within(n, passage)) for n, passage in passages.items()]
    )
    actual = find_contamination(
        docs,
        benchmark(spark, BENCHMARK_ITEMS.items()),
        MatchConfig(block_bytes=block_bytes),
    )
    rows = sorted(actual.collect())
    assert [(row.item_id, row.contaminated) for row in rows] == [
        *((n, True) for n in (1, 2, 3, 4)),
        *[(None, False)] * 2,
    ]
    (match,) = rows[0].matches
    assert (
        match.score == 1
        and within(1, passages[1])[match.start : match.end] == passages[1]
    )


def test_detects_excerpt_shared_by_all_documents(spark):
    excerpt = " ".join(BENCHMARK_ITEMS[0].split()[:15])
    docs = documents(spark, [(n, f"{prose(n, 3)} {excerpt}") for n in range(500)])
    assert (
        find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS.items()))
        .where("contaminated")
        .count()
        == 500
    )


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    invalid_items = [(4, None), (5, ""), (6, "so short")]
    items = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEMS[0]),
            (3, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[1]),
            *invalid_items,
        ],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "so short"),
        (3, "so short"),
        (None, prose("clean", 200_000)),
    ]
    contaminated = [
        (4, f"{prose('long', 200_000)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[0]),
        (3, BENCHMARK_ITEMS[1]),
    ]
    docs = documents(spark, clean + contaminated)
    actual = find_contamination(docs, items).where("contaminated")
    assert_rows_equal(
        actual.select("doc_id", "item_id"), [(4, 3), (None, 3), (3, None)]
    )
    assert_rows_equal(drop_contaminated(docs, items), documents(spark, clean).collect())


@pytest.mark.parametrize("items", [[], [(1, "two words")]])
def test_reports_no_contamination_without_valid_benchmark_items(spark, items):
    actual = find_contamination(
        documents(spark, [(1, "just two words here")]), benchmark(spark, items)
    )
    assert_rows_equal(actual, [(1, False, None, 0.0, [])])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )
