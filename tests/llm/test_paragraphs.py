"""Tests for passage deduplication, including a brute-force pairwise comparison of paragraphs."""

from __future__ import annotations

import pytest

from sharesift.llm.banding import SimilarityConfig
from sharesift.llm.paragraphs import remove_repeated_passages
from sharesift.llm.pasted import WindowSelector
from sharesift.llm.words import TokenizedTexts
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    documents,
    brute_force_components,
    prose,
    shingle_counts,
    weighted_jaccard,
)


@pytest.mark.parametrize("passage_words", [3, 12, 50])
def test_selected_windows_are_sparse_and_detect_every_shared_passage(passage_words):
    selector = WindowSelector(passage_words)
    for n in range(100):
        passage = prose(n, passage_words)
        texts = [
            f"{prose((n, side), n % 23)} {passage} {prose((side, n), n % 7)}"
            for side in "ab"
        ]
        left, right = (
            set(selector.choose(TokenizedTexts.of(["other text", text]))[1])
            for text in texts
        )
        assert left & right
    assert len(
        selector.choose(TokenizedTexts.of([prose(0, 5000)]))[0]
    ) <= 1.5 * 5000 / (selector.slack + 1)


def test_deduplicates_edited_paragraphs_by_component_without_shared_windows(spark):
    def make_variant(base_seed, n, num_changed):
        words = prose(base_seed, 70).split()
        words[34 : 34 + num_changed] = prose((base_seed, n), num_changed).split()
        return " ".join(words)

    paragraphs = {n: make_variant(n % 3, n, 1 + n % 5) for n in range(45)}
    counts = {n: shingle_counts(text) for n, text in paragraphs.items()}
    component_ids = brute_force_components(
        counts, lambda left, right: weighted_jaccard(left, right) >= 0.8
    )
    assert 3 < len(set(component_ids.values())) < 30
    docs = documents(
        spark, [(n, f"head{n}\n{text}\nfoot{n}") for n, text in paragraphs.items()]
    )
    expected_bodies = {
        n: f"{text}\n" if component_ids[n] == n else ""
        for n, text in paragraphs.items()
    }
    cleaned = remove_repeated_passages(
        docs, similarity=SimilarityConfig(hashes=64, recall=0.999, block_items=4)
    )
    assert_rows_equal(
        cleaned.drop("removed"),
        [(n, f"head{n}\n{text}foot{n}") for n, text in expected_bodies.items()],
    )


def test_removes_embedded_duplicate_passage_at_exact_word_boundaries(spark):
    passage = f"{prose('first', 25)}.\n{prose('second', 26)}"
    quote = prose("quote", 39)
    templates = {
        n: f"{prose(n, 40 + n)} é{n} {{}} à{n} {prose(-n, 90)} a{n} {quote} z{n}"
        for n in range(1, 30)
    }
    docs = documents(
        spark, [(n, template.format(passage)) for n, template in templates.items()]
    )
    starts = {n: template.index("{") for n, template in templates.items() if n > 1}
    expected = [
        (n, templates[n].format(""), [{"start": start, "end": start + len(passage)}])
        for n, start in starts.items()
    ]
    assert_rows_equal(
        remove_repeated_passages(docs),
        [(1, templates[1].format(passage), []), *expected],
    )


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    passage = prose("passage", 60)
    unshared = prose("own", 60)
    long_text = prose("long", 200_000)
    unchanged = [
        *[(1, passage)] * 2,
        (2, None),
        (3, ""),
        (None, passage),
        (4, f"{unshared}\n{unshared}"),
        (6, "same id"),
    ]
    docs = documents(
        spark, [*unchanged, (5, f"{long_text} {passage}"), (6, passage), (6, passage)]
    )
    expected = [*unchanged, (5, f"{long_text} "), (6, ""), (6, "")]
    assert_rows_equal(remove_repeated_passages(docs).drop("removed"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
