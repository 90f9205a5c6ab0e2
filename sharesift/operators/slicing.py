"""Range partitioning into slices of similar size, so that no task sorts a whole group.

Ranks, medians and running totals all need sorted rows. They sort each slice independently and
then add an offset for the preceding slices. Boundaries come from a sample, which affects load
balancing but never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sharesift.functions.arrays import literal_array
from sharesift.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
NO_KEY = -1
ROWS_PER_SLICE_CONF = "spark.sharesift.minRowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending range boundaries, stored as JSON values with their Spark type."""

    points: list
    data_type: ArrayType

    def assign(self, df: DataFrame, key: Column) -> DataFrame:
        """Set ``SLICE_COLUMN`` to a slice ID that increases with the key, or ``NO_KEY`` for null keys.

        IDs are even between boundaries and odd on a boundary. A value frequent enough to overload a
        task will be sampled as a boundary, so it gets its own slice in which all rows are tied.
        The binary search is unrolled into projections, which keeps it in generated code.
        """
        points = literal_array(self.points, self.data_type)
        index, value = F.col(SLICE_COLUMN), F.col("_key")
        df = df.withColumns({"_key": key, SLICE_COLUMN: F.lit(0)})
        for power in reversed(range(len(self.points).bit_length())):
            is_at_or_above = F.get(points, index + (2**power - 1)) <= value
            df = df.withColumn(
                SLICE_COLUMN, index + F.when(is_at_or_above, 2**power).otherwise(0)
            )
        slice_id = 2 * index - F.when(F.get(points, index - 1) == value, 1).otherwise(0)
        return df.withColumn(
            SLICE_COLUMN, F.when(value.isNull(), NO_KEY).otherwise(slice_id)
        ).drop("_key")


def choose_slice_count(spark: SparkSession, row_count: int) -> int:
    """How many slices suit this many rows; it grows with ``spark.sql.shuffle.partitions``."""
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE))
    )
    slice_limit = min(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MAX_SLICES)
    return max(1, min(row_count // rows_per_slice, slice_limit))


def get_group_size_bound(
    df: DataFrame, row_count: int, group_cols: Sequence[str]
) -> int:
    """Return an upper bound on group size. Groups are counted only if the total needs slicing."""
    if not group_cols or choose_slice_count(df.sparkSession, row_count) == 1:
        return row_count
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_size"))
        .agg(F.max("_size"))
        .first()[0]
    )


def sample_slice_boundaries(
    df: DataFrame, row_count: int, keys: Sequence[Column]
) -> list[SliceBoundaries]:
    """Compute boundaries for each key in one pass over a sample sized by the slice count.

    A value that spans several slices appears as a repeated boundary.
    """
    num_slices = choose_slice_count(df.sparkSession, row_count)
    fraction = min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(row_count, 1))
    samples_df = df.sample(fraction, seed=0).agg(
        *(
            F.sort_array(F.collect_list(key)).alias(f"key_{i}")
            for i, key in enumerate(keys)
        )
    )
    step = math.ceil(fraction * row_count / num_slices) or 1
    boundaries_df = samples_df.select(
        *(
            F.filter(name, lambda _, i: (i + 1) % step == 0).alias(name)
            for name in samples_df.columns
        )
    )
    json_arrays = boundaries_df.select(*map(F.to_json, boundaries_df.columns)).first()
    return [
        SliceBoundaries(json.loads(json_array), field.dataType)
        for json_array, field in zip(json_arrays, boundaries_df.schema, strict=True)
    ]
