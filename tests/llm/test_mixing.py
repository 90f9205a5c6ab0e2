"""Tests for source mixing by systematic sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from sharesift.llm.mixing import mix_sources, plan_mix, compute_source_targets
from sharesift.llm.queries import round_robin_weights
from sharesift.operators.frames import create_small_df
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.texts import prose, table


def corpus(spark, rows):
    return table(spark, "doc_id bigint, text string, source string", rows)


def weights(spark, rows):
    return create_small_df(spark, "source string, weight double", rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    source_rows = [(10, 3.0), (100, 2.0), (890, 1.0), (0, 2.0), (50, 0.0)]
    targets = compute_source_targets(
        create_small_df(spark, "source_size bigint, weight double", source_rows)
    )
    assert_rows_equal(
        targets.drop("weight"), [(10, 30), (100, 300), (890, 720), (0, 0), (50, 0)]
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, [(1, "", source) for source in (None, "b", "é", "B", "a", "a")]
    )
    assert_rows_equal(
        round_robin_weights(docs), [("B", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)]
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, configure
):
    sources = ["hot"] * 900 + ["warm"] * 300 + [None] * 200 + ["tiny"] * 5
    docs = corpus(
        spark,
        [(n, prose(n, 1 + n * n % 211), source) for n, source in enumerate(sources)],
    )
    source_weights = weights(
        spark, [("hot", 1.0), ("warm", 2.0), (None, 1.0), ("tiny", 1.0)]
    )
    plan = plan_mix(docs, source_weights).toArrow()
    for _, rows in plan.to_pandas().groupby("source", dropna=False):
        target = rows.target.iloc[0]
        rate = rows.target.iloc[0] / rows["size"].sum()
        assert (abs(rows.copies - rate) < 1).all() and rows.copies.max() <= 3
        assert abs(rows.copies.sum() - rate * len(rows)) < 1
        assert abs((rows.copies * rows["size"]).sum() - target) <= rows["size"].max()

    configure("spark.sql.shuffle.partitions", 29)
    assert_rows_equal(plan_mix(docs.repartition(5), source_weights), sorted_rows(plan))
    assert sorted_rows(plan_mix(docs, source_weights, seed=1)) != sorted_rows(plan)


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    rows = [
        *[(1, None, "a"), (2, "", "a"), (3, "x\ty z\n", "a"), (3, "x\ty z\n", "a")],
        *[(None, "w " * 300_000, "unweighted"), (5, " ", "wordless")],
    ]
    docs = corpus(spark, rows)
    source_weights = weights(
        spark, [("a", 1.0), ("wordless", 1.0), ("unweighted", None)]
    )
    assert_rows_equal(
        plan_mix(docs, source_weights).drop("source"),
        [
            *[(1, 0, 4, 12, 3), (2, 0, 4, 12, 3), (3, 2, 4, 12, 3), (3, 2, 4, 12, 3)],
            *[(None, 300_000, 300_000, 0, 0), (5, 0, 0, 0, 0)],
        ],
    )
    mixed = mix_sources(docs, source_weights)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.where("source = 'a'").collect() * 3)


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_empty_input_returns_no_rows(spark, operator):
    docs = corpus(spark, [])
    assert operator(docs, round_robin_weights(docs)).collect() == []
