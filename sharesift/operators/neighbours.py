"""Exact k-nearest-neighbour search within groups, for low-dimensional data.

Each group is indexed on a grid with a few hundred points per cell, and overfull cells in dense
regions are subdivided. Each query point first searches its own cell to get an upper bound on the
neighbour distance, then searches every cell within that radius.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.operators.frames import union_by_name
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from sharesift.operators.selection import top_per_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 256
# Keeps cell indices within bigint range. Cells still overfull at this depth are searched in blocks.
MAX_SPLIT_DEPTH = 30
# A cell with more query and candidate rows than this is split into blocks.
ROWS_PER_BLOCK = 4096
POINT_KEY = ["group", "point"]
CELL_KEY = ["group", "side", "cell"]


def nearest_neighbours(
    df: DataFrame,
    key: str,
    group_col: str,
    axes: Sequence[str],
    extent: float,
    num_neighbours: int,
    points_per_cell: int = POINTS_PER_CELL,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each row's nearest neighbours in its group as ``position``, ``neighbour`` and ``distance``.

    Coordinates must lie between 0 and ``extent``. Self-matches are excluded and ties go to the lower key.
    """
    points_df = materialize(
        df.select(key, group_col, F.array(*axes)).toDF("key", *POINT_KEY)
    )
    # Rows with identical coordinates share one query. Fetch one extra neighbour because self-matches
    # are dropped later. At most k rows at the same point can be neighbours of any row.
    k = num_neighbours + 1
    candidates_df = top_per_key(points_df, POINT_KEY, ["key"], k, "copy")
    cells_per_axis = F.greatest(
        F.round((F.count("*") / points_per_cell) ** (1 / len(axes))), F.lit(1)
    )
    widths_df = candidates_df.groupBy("group").agg(
        ((extent + 1) / cells_per_axis).alias("width")
    )
    # A split halves every axis. Above this threshold, child cells are closer to the target size than the parent.
    most_points = round(points_per_cell * math.sqrt(2 ** len(axes)))
    indexed_df, splits = assign_grid_cells(
        lookup_join(candidates_df, widths_df, ["group"]), most_points
    )

    origins_df = indexed_df.where(F.col("copy") == 1).select(
        *POINT_KEY, "width", F.col("side").alias("home_side")
    )
    queries_df = origins_df.withColumn("radius", F.lit(0.0))
    kth_distance = F.get("found", k - 1).distance
    is_exhaustive = (F.col("home_side") > extent) | (
        F.col("radius") >= extent * math.sqrt(len(axes))
    )
    is_done = is_exhaustive | (kth_distance <= F.col("radius")).eqNullSafe(True)
    next_radius = F.coalesce(kth_distance, F.greatest(2 * F.col("radius"), "home_side"))
    completed_dfs = []
    while True:
        results_df = _search(
            _explode_search_cells(queries_df, splits, len(axes)),
            indexed_df,
            k,
            rows_per_block,
        )
        results_df, metrics = materialize_and_measure(
            results_df, open=F.count_if(~is_done)
        )
        completed_dfs.append(results_df.where(is_done).select(*POINT_KEY, "found"))
        if not metrics["open"]:
            break
        queries_df = results_df.where(~is_done).select(
            *origins_df.columns, next_radius.alias("radius")
        )

    neighbours = F.slice(
        F.filter("found", lambda neighbour: neighbour.key != F.col("key")),
        1,
        num_neighbours,
    )
    return (
        lookup_join(points_df, union_by_name(completed_dfs), POINT_KEY)
        .select("key", "group", F.posexplode(neighbours).alias("index", "near"))
        .select("key", "group", F.col("index") + 1, "near.key", "near.distance")
        .toDF(key, group_col, "position", "neighbour", "distance")
    )


def assign_grid_cells(
    candidates_df: DataFrame, most_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates with their ``cell`` and its ``side`` length, plus the cells split at each level."""
    cell_indices = F.transform("point", lambda x: F.floor(x / F.col("side")))
    is_split = (F.count_if(F.col("copy") == 1) > most_points).alias("is_split")
    indexed_df = candidates_df.withColumn("side", F.col("width"))
    splits = []
    while True:
        indexed_df = materialize(indexed_df.withColumn("cell", cell_indices))
        overfull_df, num_overfull = materialize_and_count(
            indexed_df.groupBy(CELL_KEY).agg(is_split).where("is_split")
        )
        if not num_overfull or len(splits) == MAX_SPLIT_DEPTH:
            return indexed_df, splits
        splits.append(overfull_df)
        indexed_df = _split_full_cells(indexed_df, overfull_df).drop("is_split")


def _split_full_cells(df: DataFrame, overfull_df: DataFrame) -> DataFrame:
    side = F.when(F.col("is_split"), F.col("side") / 2).otherwise(F.col("side"))
    return lookup_join(df, overfull_df, CELL_KEY, "left").withColumn("side", side)


def _search(
    probes_df: DataFrame, indexed_df: DataFrame, k: int, rows_per_block: int
) -> DataFrame:
    """Return each query with a ``found`` array of the ``k`` nearest candidates in the cells it probes."""
    query_cols = probes_df.drop("side", "cell").columns
    union_df = union_by_name([probes_df, indexed_df.select(*CELL_KEY, "point", "key")])
    cells_df = (
        union_df.groupBy(CELL_KEY)
        .agg(
            F.ceil(F.count("*") / rows_per_block).alias("parts"),
            F.count("key").alias("residents"),
        )
        .where(F.col("residents") > 0)
    )
    bucket = F.pmod(F.xxhash64("point"), F.col("parts"))
    replica = F.col("other")
    blocks_df = (
        lookup_join(union_df, cells_df, CELL_KEY)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "block",
            F.when(F.isnull("key"), F.array(bucket, replica)).otherwise(
                F.array(replica, bucket)
            ),
        )
    )
    schema = union_df.select(*query_cols, "key", F.lit(0.0).alias("distance")).schema
    pairs_df = blocks_df.groupBy(*CELL_KEY, "block").applyInArrow(
        lambda block: _nearest_neighbours_in_block(block, schema.names, k),
        schema.toNullable(),
    )
    return (
        top_per_key(pairs_df, POINT_KEY, ["distance", "key"], k, "position")
        .groupBy(*query_cols)
        .agg(F.sort_array(F.collect_list(F.struct("distance", "key"))).alias("found"))
    )


def _explode_search_cells(
    queries_df: DataFrame, splits: list[DataFrame], dimensions: int
) -> DataFrame:
    """Return one row per query and cell within its radius, replacing split cells with their children."""
    side, index = F.col("side"), F.col("index")
    # Add a tolerance so rounding cannot exclude a cell that lies exactly at the radius.
    radius = F.col("radius") * (1 + 1e-9)
    point, parent = (
        [F.col(name)[axis] for axis in range(dimensions)]
        for name in ("point", "parent")
    )

    def explode_within_radius(
        df: DataFrame, indices_by_axis: Iterable[Column]
    ) -> DataFrame:
        df = df.withColumns(
            {"cell": F.array().cast("array<bigint>"), "gap": F.lit(0.0)}
        )
        for x, indices in zip(point, indices_by_axis, strict=True):
            offset = F.greatest(index * side - x, x - (index + 1) * side, F.lit(0))
            df = (
                df.withColumn("index", F.explode(indices))
                .withColumn("cell", F.array_append("cell", index))
                .withColumn(
                    "gap",
                    F.hypot(
                        "gap", F.when(index != F.floor(x / side), offset).otherwise(0)
                    ),
                )
                .where(F.col("gap") <= radius)
            )
        return df.drop("index", "gap", "parent", "is_split")

    bounds = ((F.greatest(x - radius, F.lit(0)), x + radius) for x in point)
    root_indices = (
        F.sequence(F.floor(low / side), F.floor(high / side)) for low, high in bounds
    )
    child_indices = [
        F.when(F.col("is_split"), F.array(2 * i, 2 * i + 1)).otherwise(F.array(i))
        for i in parent
    ]
    probes_df = explode_within_radius(
        queries_df.withColumn("side", F.col("width")), root_indices
    )
    for overfull_df in splits:
        probes_df = explode_within_radius(
            _split_full_cells(probes_df, overfull_df).withColumnRenamed(
                "cell", "parent"
            ),
            child_indices,
        )
    return probes_df


def _nearest_neighbours_in_block(
    block: pa.Table, output_cols: list[str], k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates in a block, including ties at the k-th distance."""
    is_query = block["key"].is_null().to_numpy()
    points = (
        block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    sq_distances = sum(
        np.square(np.subtract.outer(x[query_rows], x[candidate_rows])) for x in points.T
    )
    threshold = np.inf
    if len(candidate_rows) > k:
        threshold = np.partition(sq_distances, k - 1, axis=1)[:, [k - 1]]
    query_idx, candidate_idx = np.nonzero(sq_distances <= threshold)
    pairs = block.take(query_rows[query_idx]).drop_columns("key")
    pairs = pairs.append_column("key", block["key"].take(candidate_rows[candidate_idx]))
    return pairs.append_column(
        "distance", pa.array(np.sqrt(sq_distances[query_idx, candidate_idx]))
    ).select(output_cols)
