"""Tests for word tokenization and hashing."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sharesift.llm.tasks import decode_texts, slice_by_bytes
from sharesift.llm.words import TokenizedTexts
from tests.llm.texts import WORD, shingle_counts

TEXTS = st.lists(st.text("abAéÉß1 \n.—_", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_token_spans_match_regex_and_equal_tokens_share_a_hash(texts):
    tokens = TokenizedTexts.of(texts, stem_lengths=(2,))
    matches = [match for text in texts for match in WORD.finditer(text)]
    assert list(zip(tokens.starts, tokens.ends, strict=True)) == [
        match.span() for match in matches
    ]
    for hashes, length in ((tokens.hashes, None), (tokens.stems[0], 2)):
        normalized = [match[0].lower()[:length] for match in matches]
        assert (
            len(set(normalized))
            == len(set(hashes))
            == len(set(zip(normalized, hashes, strict=True)))
        )


@settings(deadline=None)
@given(TEXTS)
def test_shingles_are_independent_of_batching(texts):
    hashes, sizes = TokenizedTexts.of(texts).shingles(5)
    assert sizes.tolist() == [shingle_counts(text).total() for text in texts]
    assert hashes.tolist() == [
        value
        for text in texts
        for value in TokenizedTexts.of([text]).shingles(5)[0].tolist()
    ]


def test_scripts_without_spaces_yield_one_token_per_character():
    assert TokenizedTexts.of(["中文ok。日本"]).counts.tolist() == [5]


def test_batches_include_each_text_once_without_splitting():
    texts = pa.array(["a" * 3000, None, "b", "c" * 700, "d"])
    batches = [
        decode_texts(texts[batch_slice]) for batch_slice in slice_by_bytes(texts, 1024)
    ]
    assert len(batches) > 1 and sum(batches, []) == [
        "a" * 3000,
        "",
        "b",
        "c" * 700,
        "d",
    ]
