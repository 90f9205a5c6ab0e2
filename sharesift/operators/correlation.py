"""Rank correlation within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.operators.ranking import Ranking, smallest_first

MIN_PAIRS = 3


def varies(column: str) -> Column:
    """Check whether a column is non-constant within a group.

    Compares min and max because rounding error can give identical values a positive variance.
    """
    return F.min(column) < F.max(column)


def rank_correlations(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Return the number of non-null ``pairs`` and their Spearman ``rank_correlation`` for each group.

    The correlation is null if there are fewer than ``MIN_PAIRS`` pairs or either column is constant.
    """
    is_complete = F.isnotnull(x_col) & F.isnotnull(y_col)
    pairs = df.withColumns(
        {name: F.when(is_complete, F.col(name)) for name in (x_col, y_col)}
    )
    ranked = Ranking.of(pairs, group_cols).rank(
        _x=smallest_first(x_col), _y=smallest_first(y_col)
    )
    stddev_product = F.sqrt(F.var_pop("_x") * F.var_pop("_y"))
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop("_x", "_y") / stddev_product)
    )
    is_defined = (F.count("_x") >= MIN_PAIRS) & varies("_x") & varies("_y")
    return ranked.rows.groupBy(*group_cols).agg(
        F.count("_x").alias("pairs"),
        F.when(is_defined, correlation).alias("rank_correlation"),
    )
