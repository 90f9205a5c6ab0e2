"""Tests for k-means tree vector search against a brute-force reference."""

from __future__ import annotations

import logging
import math

import numpy as np
import pytest

from sharesift.llm.queries import nearest_embeddings, read_table
from sharesift.llm.vector_search import SearchConfig, VectorIndex
from tests.compare import assert_rows_equal
from tests.llm.texts import table


def make_vectors_df(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def brute_force_top_k(vectors, query_id, k):
    dot_products = {
        n: float(np.cumsum(np.multiply(vector, vectors[query_id]))[-1])
        for n, vector in vectors.items()
    }
    top_ids = sorted(vectors.keys() - {query_id}, key=lambda n: (-dot_products[n], n))[
        :k
    ]
    return [(query_id, rank, n, dot_products[n]) for rank, n in enumerate(top_ids, 1)]


def recall(actual, vectors, k=20):
    expected = {
        (q, n, score)
        for q in vectors
        if q % 20 == 0
        for _, _, n, score in brute_force_top_k(vectors, q, k)
    }
    rows = actual.drop("rank").collect()
    assert len(rows) == len(expected)
    return len(expected & set(rows)) / len(expected)


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = dict(
        read_table(spark, medium_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert recall(nearest_embeddings(spark, medium_dir), vectors) >= 0.9


def test_search_visits_few_leaves_for_clustered_vectors_with_varying_norms(
    spark, caplog
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16)) * rng.uniform(0.5, 2, (30, 1))
    vectors = dict(
        enumerate(
            (rng.choice(centroids, 2000) + 0.1 * rng.normal(size=(2000, 16))).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    with caplog.at_level(logging.INFO, "sharesift.llm.vector_search"):
        index = VectorIndex.build(
            vectors_df, SearchConfig(sample_rows=1000, leaf_size=8)
        )
        actual = index.nearest(vectors_df.where("vec_id % 20 = 0"))
    num_visits, num_leaves, _ = caplog.records[-1].args
    assert recall(actual, vectors) >= 0.9 and num_visits < num_leaves / 4


def test_splits_duplicate_vectors_across_blocks_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: [0.3, 0.1, 0.7] if n % 2 else rng.normal(size=3).tolist() for n in range(150)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    actual = VectorIndex.build(
        vectors_df, SearchConfig(recall=1.0, block_rows=20, leaf_size=8)
    ).nearest(vectors_df, k=40)
    assert sorted(actual.collect()) == [
        row for n in vectors for row in brute_force_top_k(vectors, n, 40)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [-2.0, 1.0], 2: [0.0, 1e-30]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid.items(), (0, valid[0]), (None, [5.0, 5.0]), *enumerate(invalid, 10)],
    )
    expected = [row for n in valid for row in brute_force_top_k(valid, n, 20)]
    assert_rows_equal(VectorIndex.build(vectors_df).nearest(vectors_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    actual = VectorIndex.build(make_vectors_df(spark, rows)).nearest(
        make_vectors_df(spark, rows)
    )
    assert (
        actual.columns == ["query_id", "rank", "vec_id", "score"]
        and actual.collect() == []
    )
