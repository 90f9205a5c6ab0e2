"""Tests for ranks, running aggregates and medians against plain Python, on all code paths and skewed data."""

from __future__ import annotations

import math
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sharesift.operators.frames import create_small_df
from sharesift.operators.medians import exact_medians
from sharesift.operators.ranking import (
    Ranking,
    estimate_ranks,
    largest_first,
    smallest_first,
)
from sharesift.operators.selection import MAX_WINDOW_GROUP_LIMIT, top_per_key
from sharesift.operators.slicing import (
    MAX_SLICES,
    ROWS_PER_SLICE_CONF,
    SLICE_COLUMN,
    SliceBoundaries,
    sample_slice_boundaries,
)
from tests.compare import assert_rows_equal

EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 1e-300, 1e300]
EDGE_CASE_STRINGS = [None, "", "999000", "121212004", "a", "B", "é", "～", "𝒳", 'q"\\']


def average_rank(value, values, descending=False):
    if value is None or value != value:
        return None
    valid_values = [other for other in values if other is not None and other == other]
    num_preceding = sum(
        other > value if descending else other < value for other in valid_values
    )
    return num_preceding + (valid_values.count(value) + 1) / 2


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about a third of the values are tied and half of the rows are in one group."""
    rng = Random(1)
    values = (
        [0.0] * 100
        + EDGE_CASE_DOUBLES * 3
        + [round(rng.gauss(0, 3), 1) for _ in range(180)]
    )
    groups = ["big", "big", "small", None]
    return [
        (i, rng.choice(groups), value, rng.choice(EDGE_CASE_STRINGS))
        for i, value in enumerate(values)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_df(
        spark, "id int, grp string, value double, word string", rows
    ).repartition(5)


def test_ties_get_average_rank(spark, any_size):
    df = create_small_df(
        spark, "value double", [(9,), (7,), (7,), (None,), (math.nan,), (1,)] * 2
    )
    ranked = Ranking.of(df).rank(rank=largest_first("value")).rows
    assert_rows_equal(
        ranked.select("rank"), [(1.5,), (4.5,), (4.5,), (None,), (None,), (7.5,)] * 2
    )


@pytest.mark.parametrize("within", [[], ["grp"]])
def test_ranks_counts_and_positions(table, rows, any_size, within):
    ranked = (
        Ranking.of(table, within)
        .rank(by_value=largest_first("value"), by_word=smallest_first("word"))
        .count(words="word")
        .number("position", ["word", "id"], start=10**10)
    )
    expected = []
    for row in rows:
        group_rows = [other for other in rows if not within or other[1] == row[1]]
        group_rows.sort(key=lambda other: (other[3] is None, other[3], other[0]))
        _, _, values, words = zip(*group_rows, strict=True)
        ranks = average_rank(row[2], values, descending=True), average_rank(
            row[3], words
        )
        expected.append(
            (
                row[0],
                *ranks,
                len(words) - words.count(None),
                10**10 + group_rows.index(row),
            )
        )
    assert_rows_equal(ranked.rows.drop("grp", "value", "word"), expected)


def test_top_n_truncates_ties_but_averages_rank_over_all_tied_rows(spark, any_size):
    scores = [("x", 1, "Z"), *(("x", 2, name) for name in "HGFEDCBA"), ("x", 3, "Y")]
    scores += [("y", 5, "M"), ("y", None, "O"), ("y", None, "N"), ("y", None, "P")]
    ranking = Ranking.of(
        create_small_df(spark, "grp string, score int, name string", scores), ["grp"]
    )
    top = ranking.top(3, "score", "name", rank="rank", position="position").rows
    expected = [
        ("Z", 1, 1),
        ("A", 5.5, 2),
        ("B", 5.5, 3),
        ("M", 1, 1),
        ("N", None, 2),
        ("O", None, 3),
    ]
    assert_rows_equal(top.select("name", "rank", "position"), expected)


def test_top_per_key_with_limit_above_pushdown_threshold(spark):
    limit = MAX_WINDOW_GROUP_LIMIT + 1
    top = top_per_key(
        spark.range(5000).withColumn("key", F.col("id") < 3),
        ["key"],
        ["id"],
        limit,
        "n",
    )
    assert_rows_equal(
        top.groupBy("key").agg(F.max("id"), F.max("n")),
        [(True, 2, 3), (False, limit + 2, limit)],
    )


def test_ranking_handles_empty_and_all_null_input(table, any_size):
    for df in (table.limit(0), table.where("word IS NULL")):
        ranked = Ranking.of(df).rank(rank=largest_first("word")).rows
        assert_rows_equal(ranked.select("rank"), [(None,)] * df.count())


@pytest.mark.usefixtures("sliced")
def test_groups_are_sliced_only_if_one_is_oversized(spark):
    df = spark.range(3000).withColumn("even", F.floor(F.col("id") / 100))
    df = df.withColumn("skewed", F.greatest("even", F.lit(9)))
    assert [
        Ranking.of(df, keys).needs_slices for keys in ([], ["skewed"], ["even"])
    ] == [True, True, False]


def test_slices_are_balanced_and_isolate_frequent_values(spark, configure):
    configure(ROWS_PER_SLICE_CONF, 100)
    value = F.when(F.col("id") < 10_000, 5.0).otherwise(1000 + F.rand(1) / 1e6)
    df = spark.range(30_000).select(value.alias("value"))
    (boundaries,) = sample_slice_boundaries(df, 30_000, [F.col("value")])
    sizes = dict(
        boundaries.assign(df, F.col("value")).groupBy(SLICE_COLUMN).count().collect()
    )
    assert max(size for slice_id, size in sizes.items() if slice_id % 2) == 10_000
    assert max(size for slice_id, size in sizes.items() if slice_id % 2 == 0) < 2000


def test_slice_assignment_with_max_number_of_boundaries(spark):
    boundaries = SliceBoundaries(
        list(range(1, 2 * MAX_SLICES, 2)), ArrayType(LongType())
    )
    assigned = boundaries.assign(spark.range(2 * MAX_SLICES + 1), F.col("id"))
    assert assigned.agg(F.bool_and(F.col(SLICE_COLUMN) == F.col("id"))).first()[0]


def test_estimated_ranks_are_within_tolerance_and_preserve_order(spark):
    value = F.when(F.col("id") < 3000, 0.0).when(
        F.col("id") < 9000, F.round(F.randn(1), 3)
    )
    df = spark.range(9100).select(value.alias("value"))
    result = (
        estimate_ranks(df, estimate=largest_first("value"))
        .toPandas()
        .sort_values("value")
    )
    assert result.estimate.isna().equals(result.value.isna())
    assert (
        result.estimate - result.value.rank(ascending=False)
    ).abs().max() < 9000 / 250 + 1
    assert result.estimate.dropna().is_monotonic_decreasing
    assert result.estimate.dropna().between(1, 9000).all()
    assert result.groupby("value").estimate.nunique().max() == 1


def test_medians(table, rows, any_size):
    finite_rows = [row for row in rows if row[2] is not None and math.isfinite(row[2])]
    groups = {}
    for _, group, value, word in finite_rows:
        groups.setdefault((group, word), []).append(value + 1)
    value = F.when(F.abs("value") < math.inf, F.col("value") + 1)
    medians = exact_medians(table, ["grp", "word"], value, "median")
    assert_rows_equal(
        medians, [(*group, median(values)) for group, values in groups.items()]
    )
