"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.operators.frames import quoted

# Spark applies a window limit before the shuffle only up to this threshold. Above it, keys are salted.
MAX_WINDOW_GROUP_LIMIT = 1000
SALT_BUCKETS = 1024


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position_col``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle. Each task emits at most
    ``limit`` rows per key, so skewed keys are reduced on the map side.
    """

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(position_col, row_number).where(
            F.col(position_col) <= limit
        )

    if limit > MAX_WINDOW_GROUP_LIMIT:
        df = keep_top_n(
            df, *keys, F.pmod(F.hash(*map(quoted, df.columns)), F.lit(SALT_BUCKETS))
        )
    return keep_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Its nulls are not filled from other rows."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])
