"""Tests for language identification by cross-parsing."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharesift.llm.language import (
    LANE_BYTES,
    SuffixAutomaton,
    count_phrases,
    fit_languages,
    identify_languages,
)
from sharesift.llm.queries import document_languages, read_table
from tests.compare import assert_rows_equal
from tests.llm.texts import documents, prose, table

SYLLABLES = {
    "north": "kra stö brük nig ält",
    "south": "la mia ño que si",
    "east": "жи ва мо ск ую",
}


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


def count_greedy_phrases(sample, text):
    count, remaining = 0, text + b"\0"
    while remaining:
        remaining = remaining[
            next(
                n for n in range(1, len(remaining) + 1) if remaining[:n] not in sample
            ) :
        ]
        count += 1
    return count


@settings(deadline=None)
@given(
    st.text("ab ", min_size=1),
    st.lists(st.text("abc ", min_size=1, max_size=30), max_size=4),
)
def test_automaton_phrase_counts_match_naive_substring_search(sample, texts):
    texts = [
        (text * repeats).encode()
        for text in [sample, *texts]
        for repeats in (1, 32, 128)
    ]
    (counts,) = count_phrases([SuffixAutomaton.of(sample.encode())], texts)
    assert counts.tolist() == [
        count_greedy_phrases(sample.encode(), text) for text in texts
    ]


@pytest.mark.parametrize(
    "size", [LANE_BYTES - 1, LANE_BYTES, LANE_BYTES + 1, 5 * LANE_BYTES]
)
def test_match_of_any_length_counts_as_one_phrase(size):
    sample = prose("sample", 2000, SYLLABLES["south"]).encode()
    texts = [sample[7 : 7 + size], b"", sample[:size]]
    assert count_phrases([SuffixAutomaton.of(sample)], texts).tolist() == [[1, 1, 1]]


def test_classifies_full_text_with_imbalanced_training_data(spark):
    sizes = {"north": 600, "south": 3, "east": 30}
    training_rows = [
        (prose(n, 40, SYLLABLES[lang]), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    edge_cases = [
        training_rows[0],
        (None, "none"),
        ("12 34", "digits"),
        ("unlabelled", None),
        ("q", "tiny"),
    ]
    model = fit_languages(make_labelled_df(spark, training_rows + edge_cases))
    assert model.automata.keys() == {*sizes, "tiny"}

    bilingual_text = f"{prose('a', 20_000, SYLLABLES['north'])} {prose('b', 150_000, SYLLABLES['south'])}"
    short_text = prose("c", 5, SYLLABLES["east"]).upper()
    rows = [
        (1, bilingual_text),
        (2, short_text),
        (2, short_text),
        (None, prose("d", 9, SYLLABLES["north"])),
    ]
    actual = identify_languages(
        documents(spark, [*rows, (3, None), (4, ""), (5, "1 + 2 € ①")]), model
    )
    assert_rows_equal(
        actual.selectExpr("doc_id", "lang_pred", "round(score)"),
        [
            (1, "south", 1),
            *[(2, "east", 1)] * 2,
            (None, "north", 1),
            *((n, "und", 0) for n in (3, 4, 5)),
        ],
    )


def test_breaks_ties_by_language_name(spark):
    model = fit_languages(
        make_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "words")]), model), [(1, "a", 0.5)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(make_labelled_df(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "words")]), model), [(1, "und", 0.0)]
    )


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    ground_truth = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, medium_dir).join(ground_truth, "doc_id").toPandas()
    )
    assert predictions.held_out.mean() == pytest.approx(0.25, abs=0.02)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
