"""Tests for DartMinHash and near-duplicate clustering against a brute-force pairwise reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from sharesift.llm import collisions
from sharesift.llm.banding import SimilarityConfig, jaccard_matrix
from sharesift.llm.darts import dart_signatures, weight_regions
from sharesift.llm.hashing import mix64
from sharesift.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from sharesift.operators.joins import BROADCAST_BYTES_KEY
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    documents,
    replace_words,
    brute_force_components,
    prose,
    shingle_counts,
    weighted_jaccard,
)


@pytest.mark.parametrize("elements", [1, 3, 40, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).integers(1, 6, (2, elements))
    element_hashes = mix64(np.arange(1, elements + 1, dtype=np.uint64))
    sizes = weights.sum(axis=1)
    regions = weight_regions(
        np.concatenate([np.repeat(element_hashes, row) for row in weights]), sizes
    )
    left, right = dart_signatures(regions, sizes, 4096)
    assert (left == right).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    assert np.array_equal(
        dart_signatures(regions[sizes[0] :], sizes[1:], 4096)[0], right
    )


def test_lsh_bands_are_tuned_to_target_recall():
    assert SimilarityConfig().bands() == (25, 5)
    with pytest.raises(ValueError):
        SimilarityConfig(hashes=2).bands()


def test_jaccard_matrix_is_exact():
    rng = np.random.default_rng(0)
    sets = [
        rng.choice(20_000, size, replace=False) for size in (1, 9000, 15_000, 15_000)
    ]
    expected = [
        [len(set(a) & set(b)) / len(set(a) | set(b)) for a in sets] for b in sets
    ]
    assert jaccard_matrix(sets).tolist() == expected


@pytest.mark.parametrize("block_items", [4, 256])
def test_clusters_match_brute_force_components(spark, block_items):
    variants = [replace_words(prose("crowd", 150), n, n % 6) for n in range(60)]
    sliding_windows = [
        " ".join(prose("chain", 400).split()[start:][:100])
        for start in range(0, 240, 8)
    ]
    shared_prefix = [f"{prose('shared', 80)} {prose(n, 25)}" for n in range(20)]
    at_threshold = [
        " ".join(prose("edge", 104).split()[:length]) for length in (104, 84, 67)
    ]
    repeated_lines = [f"{prose('line', 10)}\n" * repeats for repeats in (10, 11, 30)]
    texts = dict(
        enumerate(
            [
                *variants,
                *sliding_windows,
                *shared_prefix,
                *at_threshold,
                *repeated_lines,
            ]
        )
    )
    counts = {n: shingle_counts(text) for n, text in texts.items()}
    expected = brute_force_components(
        counts, lambda left, right: weighted_jaccard(left, right) >= 0.8
    )
    actual = near_duplicate_classes(
        documents(spark, texts.items()), SimilarityConfig(block_items=block_items)
    )
    assert_rows_equal(
        actual, [(n, min_id, n != min_id) for n, min_id in expected.items()]
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_handles_null_empty_duplicate_and_long_inputs(
    spark, configure, broadcast_bytes
):
    for config_key in (BROADCAST_BYTES_KEY, "spark.sql.autoBroadcastJoinThreshold"):
        configure(config_key, broadcast_bytes)
    long_text = prose("long", 200_000)
    different_ending = long_text[: len(long_text) // 2] + prose("ending", 100_000)
    clusters = {
        1: [(1, None), (2, ""), (None, None)],
        3: [(3, "?!"), (3, "?!")],
        4: [(4, "...")],
        5: [(5, "Two words"), (6, "two,  WORDS.")],
        7: [(7, long_text), (8, replace_words(long_text, 0, 500))],
        9: [(9, different_ending)],
        None: [(None, "no id")],
    }
    docs = documents(spark, [row for rows in clusters.values() for row in rows])
    expected = [
        (doc_id, min_id, doc_id != min_id)
        for min_id, rows in clusters.items()
        for doc_id, _ in rows
    ]
    assert_rows_equal(near_duplicate_classes(docs), expected)
    canonical_docs = documents(spark, [rows[0] for rows in clusters.values()])
    assert_rows_equal(drop_near_duplicates(docs), canonical_docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_find_hash_collisions_returns_exactly_the_entries_with_duplicate_hashes(
    spark, monkeypatch
):
    monkeypatch.setattr(collisions, "ENTRIES_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    rows = [
        (n, [7] * (n % 3 == 0) + rng.integers(-900, 900, n % 5).tolist())
        for n in range(400)
    ]
    counts = Counter(value for _, values in rows for value in values)
    actual = collisions.find_hash_collisions(
        spark.createDataFrame(rows, "id int, hash array<bigint>"), "hash"
    )
    assert_rows_equal(
        actual,
        [(value, n) for n, values in rows for value in values if counts[value] > 1],
    )
