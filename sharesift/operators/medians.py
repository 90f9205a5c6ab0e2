"""Exact medians for groups of any size.

Spark's ``median`` buffers all of a group's values in one task's memory. For large groups, values
are first counted per slice, and only the slices that contain a group's median are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize_and_count
from sharesift.operators.slicing import (
    SLICE_COLUMN,
    get_group_size_bound,
    sample_slice_boundaries,
    choose_slice_count,
)


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the median of each group with non-null values, averaging the middle two for even counts."""
    values_df, row_count = materialize_and_count(
        df.select(*group_cols, value.alias("_value")).where(F.col("_value").isNotNull())
    )
    if (
        choose_slice_count(
            df.sparkSession, get_group_size_bound(values_df, row_count, group_cols)
        )
        == 1
    ):
        return values_df.groupBy(*group_cols).agg(F.median("_value").alias(output_col))

    (boundaries,) = sample_slice_boundaries(values_df, row_count, [F.col("_value")])
    values_df = boundaries.assign(values_df, F.col("_value"))
    group_window = Window.partitionBy(*group_cols)
    median_slices_df = (
        values_df.groupBy(*group_cols, SLICE_COLUMN)
        .count()
        .withColumn("_total", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy(SLICE_COLUMN)) - F.col("count"),
        )
        .where(_contains_median())
        .drop("count")
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy("_value")
    return (
        lookup_join(values_df, median_slices_df, [*group_cols, SLICE_COLUMN])
        .groupBy(*group_cols, SLICE_COLUMN, "_total", "_before", "_value")
        .count()
        .withColumn(
            "_before",
            F.col("_before") + F.sum("count").over(slice_window) - F.col("count"),
        )
        .where(_contains_median())
        .groupBy(*group_cols)
        .agg((F.min("_value") / 2 + F.max("_value") / 2).alias(output_col))
    )


def _contains_median() -> Column:
    """Return whether the ``count`` values at offset ``_before`` include a middle value out of ``_total``."""
    midpoint = F.col("_total") / 2
    return (F.col("_before") <= midpoint) & (
        F.col("_before") + F.col("count") >= midpoint
    )
