"""Tests for column handling, type inference, connected components, nearest neighbours and regression."""

from __future__ import annotations

import math
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharesift.operators import coercion, frames
from sharesift.operators.components import connected_components
from sharesift.operators.correlation import rank_correlations
from sharesift.operators.frames import create_small_df
from sharesift.operators.joins import BROADCAST_BYTES_KEY, null_safe_join, lookup_join
from sharesift.operators.neighbours import assign_grid_cells, nearest_neighbours
from sharesift.operators.regression import FOLDS, fit_out_of_fold_models
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: frames.keep_columns(df, ["absent"]),
        lambda df: frames.remove_columns(df, ["absent"]),
        lambda df: frames.relabel(df, {"absent": "x"}),
        lambda df: frames.move_columns_first(df, "ID"),
        lambda df: frames.remove_column_at(df, 1),
        lambda df: frames.enforce_schema(df, StructType.fromDDL("id string")),
    ],
)
def test_missing_column_or_type_mismatch_raises_schema_error(spark, operation):
    with pytest.raises(frames.SchemaError):
        operation(spark.range(1))


def test_column_names_support_special_characters(spark):
    df = create_small_df(spark, "a double, b int, c int", [(math.inf, 2, 3)]).toDF(
        "P.E (x)", "`b`", "c"
    )
    reordered = frames.move_columns_first(frames.nullify_non_finite(df), "c")
    assert frames.remove_column_at(reordered, 2).first().asDict() == {
        "c": 3,
        "P.E (x)": None,
    }


def test_one_unparseable_value_keeps_column_as_string(spark):
    columns = {
        "whole": ["1", "-2,000"],
        "fraction": ["1", "2.0"],
        "huge": ["1", "9223372036854775808"],
        "nulls": [None, None],
        "prose": ["1,000", "1d"],
    }
    df = create_small_df(
        spark,
        ", ".join(f"{n} string" for n in columns),
        zip(*columns.values(), strict=True),
    )
    typed = coercion.apply_inferred_types(
        df, coercion.profile_text_columns(df, list(columns))
    )
    assert [dtype for _, dtype in typed.dtypes] == [
        "bigint",
        "double",
        "double",
        "bigint",
        "string",
    ]
    assert_rows_equal(
        typed, [(1, 1, 1, None, "1,000"), (-2000, 2, 2.0**63, None, "1d")]
    )
    assert coercion.profile_text_columns(df.limit(0), list(columns)).count() == len(
        columns
    )


def test_union_batches_preserves_values_across_schema_changes(spark):
    old_df = create_small_df(
        spark, "id int, ratio double, note double, gone int", [(1, 0.5, 7.0, 9)]
    )
    new_df = create_small_df(
        spark,
        "extra int, note string, ratio string, id bigint",
        [(3, "3d", "1.0E-9", 2)],
    )
    batches = {"old": old_df, "new": new_df}
    result = coercion.union_batches(batches, "batch")
    assert result.columns == ["id", "ratio", "note", "gone", "extra", "batch"]
    assert sorted(result.collect()) == [
        (1, 0.5, "7.0", 9, None, "old"),
        (2, 1e-9, "3d", None, 3, "new"),
    ]
    changes = {
        change.column: change.change
        for change in coercion.detect_schema_changes(batches)
    }
    assert changes == dict.fromkeys(["id", "ratio", "note"], "retyped") | {
        "gone": "lost",
        "extra": "added",
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, configure, how):
    df = create_small_df(
        spark,
        "id int, key string",
        enumerate(["hot"] * 40 + [None, None, "a", "absent"]),
    )
    lookup_df = create_small_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), (None, 3), ("a", 4)]
    )
    configure(BROADCAST_BYTES_KEY, -1)
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how).collect(),
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [*pairwise(chain), *((500, n) for n in range(300, 400)), (7000, 7000)]
    edges += [(901, 902), (902, 900), (900, 901), (901, 900)]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    result = connected_components(create_small_df(spark, "a int, b int", edges))
    assert_rows_equal(result, [*expected, (901, 900), (902, 900)])


@pytest.mark.parametrize(("points_per_cell", "rows_per_block"), [(256, 4096), (3, 16)])
def test_nearest_neighbours_match_brute_force_search(
    spark, points_per_cell, rows_per_block
):
    rng = Random(4)
    points = [("wide", rng.randint(0, 99), rng.randint(0, 99)) for _ in range(150)]
    points += [("wide", 50, 50)] * 80 + [
        ("pair", 1, 1),
        ("pair", 99, 99),
        ("alone", 5, 5),
    ]
    points += [("huddle", rng.randint(0, 6), rng.randint(0, 6)) for _ in range(60)]
    rows = [(key, *point) for key, point in enumerate([*points, ("huddle", 99, 99)])]
    expected = []
    for key, group, x, y in rows:
        peers = [other for other in rows if other[1] == group and other[0] != key]
        nearest = sorted(((x - p[2]) ** 2 + (y - p[3]) ** 2, p[0]) for p in peers)[:3]
        expected += [
            (key, group, i, peer, d**0.5) for i, (d, peer) in enumerate(nearest, 1)
        ]
    df = create_small_df(spark, "id int, grp string, x double, y double", rows)
    result = nearest_neighbours(
        df, "id", "grp", ["x", "y"], 99, 3, points_per_cell, rows_per_block
    )
    assert_rows_equal(result, expected)


def test_only_dense_grid_cells_are_split(spark):
    dense_points = [[x / 2, y / 2] for x in range(20) for y in range(20)]
    rows = [("a", point, 1, 50.0) for point in [*dense_points, [99.0, 99.0]]]
    df = create_small_df(
        spark, "group string, point array<double>, copy int, width double", rows
    )
    assignments, _ = assign_grid_cells(df, most_points=60)
    cell_counts = assignments.groupBy("side", "cell").count().collect()
    assert sum(cell["count"] for cell in cell_counts) == len(rows)
    assert max(cell["count"] for cell in cell_counts) <= 60
    assert (50.0, [1, 1], 1) in cell_counts


def test_out_of_fold_models_match_least_squares_on_training_folds(spark):
    points = np.random.default_rng(5).normal(size=(200, 3))
    folds = np.arange(200) % FOLDS
    rows = [(int(fold), *point) for fold, point in zip(folds, points, strict=True)]
    df = create_small_df(
        spark, "fold int, a double, b double, y double", [*rows, (FOLDS, 1, 1, None)]
    )
    for fold, model in enumerate(fit_out_of_fold_models(df, ["a", "b"], "y", "fold")):
        train_points = points[folds != fold]
        design_matrix = np.column_stack(
            [np.ones(len(train_points)), train_points[:, :2]]
        )
        assert model == pytest.approx(
            np.linalg.lstsq(design_matrix, train_points[:, 2])[0], abs=1e-5
        )
    assert (
        fit_out_of_fold_models(df.where(F.col("fold") == 0), ["a"], "y", "fold")[0]
        is None
    )


def test_rank_correlation_requires_three_pairs_and_nonzero_variance(spark):
    rows = [("falls", x, -(x**3)) for x in range(5)] + [
        ("flat", x, 1) for x in range(5)
    ]
    rows += [("few", 1, 1), ("few", 2, 2), ("few", 3, None), ("none", None, 1)]
    result = rank_correlations(
        create_small_df(spark, "grp string, x int, y int", rows), ["grp"], "x", "y"
    )
    assert_rows_equal(
        result,
        [("falls", 5, -1), ("flat", 5, None), ("few", 2, None), ("none", 0, None)],
    )
