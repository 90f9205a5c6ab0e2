"""Exact ranks and row numbers over a whole market, or within groups of any size.

Ranks here are average ranks: tied rows share their mean position, so 9, 7, 7, 1 rank as 1, 2.5,
2.5, 4. Spark's ``rank`` gives 1, 2, 2, 4, and runs in a single task over an unpartitioned window.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sharesift.functions.arrays import literal_array
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize_and_count
from sharesift.operators.selection import top_per_key
from sharesift.operators.slicing import (
    NO_KEY,
    SLICE_COLUMN,
    SliceBoundaries,
    get_group_size_bound,
    sample_slice_boundaries,
    choose_slice_count,
)
from sharesift.session import get_shuffle_partitions

QUANTILE_STEPS = 200


@dataclass(frozen=True)
class SortOrder:
    """A column to rank by and its sort direction."""

    column: str
    descending: bool


def largest_first(column: str) -> SortOrder:
    """Return a descending sort order, so the largest value gets rank 1."""
    return SortOrder(column, descending=True)


def smallest_first(column: str) -> SortOrder:
    """Return an ascending sort order, so the smallest value gets rank 1."""
    return SortOrder(column, descending=False)


@dataclass(frozen=True)
class Ranking:
    """Builder that adds rank columns, range-partitioning the rows into slices when needed.

    Slicing is used if a group is large and exceeds the average shuffle partition. Each rank then
    costs one shuffle on (group, slice) and a lookup of the slice offsets (see ``slicing``).
    Otherwise each group is a single slice, and all ranks share one shuffle.

    >>> Ranking.of(companies).rank(size_rank=largest_first("market_cap_m")).rows
    """

    frame: DataFrame
    size: int
    within: tuple[str, ...]
    needs_slices: bool
    is_checkpoint: bool = True

    @classmethod
    def of(cls, rows: DataFrame, within: Sequence[str] = ()) -> Ranking:
        """Checkpoint and count the rows to start a ranking, grouped by the ``within`` columns."""
        spark = rows.sparkSession
        df, row_count = materialize_and_count(rows.withColumn(SLICE_COLUMN, F.lit(0)))
        max_group_size = get_group_size_bound(df, row_count, within)
        needs_slices = choose_slice_count(
            spark, max_group_size
        ) > 1 and max_group_size >= row_count / get_shuffle_partitions(spark)
        return cls(df, row_count, tuple(within), needs_slices)

    @classmethod
    def of_few(cls, rows: DataFrame, max_rows: int) -> Ranking:
        """Start a small ranking of at most ``max_rows`` rows, using plain windows and no checkpoint."""
        return cls(
            rows.withColumn(SLICE_COLUMN, F.lit(0)),
            max_rows,
            (),
            needs_slices=False,
            is_checkpoint=False,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.frame.drop(SLICE_COLUMN)

    def ordered_by(self, position: str) -> DataFrame:
        """Return ``rows`` sorted by a row number column added by ``number``."""
        is_single_partition = not self.needs_slices and not self.within
        return (
            self.rows.sortWithinPartitions(position)
            if is_single_partition
            else self.rows.orderBy(position)
        )

    def derive(self, **columns: Column) -> Ranking:
        """Add derived columns, such as a sum of ranks that will itself be ranked."""
        return self._changed(self.frame.withColumns(columns))

    def where(self, condition: Column) -> Ranking:
        """Filter the rows. Subsequent ranks cover only the remaining rows."""
        return self._changed(self.frame.where(condition))

    def rank(self, **orders: SortOrder) -> Ranking:
        """Add an average rank column per keyword. Null and NaN get a null rank and take no position."""
        values = {name: self._value(order.column) for name, order in orders.items()}
        if not self.needs_slices:
            return self.derive(
                **{
                    name: F.when(
                        value.isNotNull(), self._rank_in_slice(value, orders[name])
                    )
                    for name, value in values.items()
                }
            )
        base = self._settled()
        ranked_df = base.frame
        all_boundaries = sample_slice_boundaries(
            base.frame, base.size, list(values.values())
        )
        for (name, value), boundaries in zip(
            values.items(), all_boundaries, strict=True
        ):
            ranked_df = base._with_sliced_rank(
                ranked_df, name, value, orders[name], boundaries
            )
        return base._changed(ranked_df.withColumn(SLICE_COLUMN, F.lit(0)))

    def number(self, name: str, by: Sequence[str], start: int = 1) -> Ranking:
        """Add row numbers in ascending order of ``by``, nulls last. ``by`` must form a unique key."""
        order = [F.asc_nulls_last(column) for column in by]
        position = F.row_number().over(self._slice().orderBy(*order)).cast("bigint") + (
            start - 1
        )
        if not self.needs_slices:
            return self.derive(**{name: position})
        base = self._settled()
        sort_key = F.struct(
            *(field for c in by for field in (F.isnull(c).alias(f"no_{c}"), c))
        )
        (boundaries,) = sample_slice_boundaries(base.frame, base.size, [sort_key])
        numbered_df = base._with_offsets(
            base.frame, sort_key, boundaries, descending=False
        ).withColumns({name: F.col("_before") + position, SLICE_COLUMN: F.lit(0)})
        return base._changed(numbered_df.drop("_before", "_size"))

    def count(self, **columns: str) -> Ranking:
        """For each keyword, add the per-group count of non-null values in the given column."""
        counts = {name: F.count(column) for name, column in columns.items()}
        if not self.needs_slices:
            return self.derive(
                **{name: count.over(self._slice()) for name, count in counts.items()}
            )
        base = self._settled()
        group_cols = [*self.within, SLICE_COLUMN]
        totals_df = base.frame.groupBy(group_cols).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        return base._changed(lookup_join(base.frame, totals_df, group_cols))

    def top(
        self, limit: int, score: str, tiebreak: str, rank: str, position: str
    ) -> Ranking:
        """Keep each group's ``limit`` lowest-scoring rows, nulls last, and add their rank and position.

        Ranks account for ties beyond the limit. In a large table, only rows whose score can
        qualify are sorted.
        """
        candidates = self._contenders(limit, score) if self.needs_slices else self
        ranked = candidates.rank(**{rank: smallest_first(score)}).number(
            position, [score, tiebreak]
        )
        return ranked.where(F.col(position) <= limit)

    def _changed(self, df: DataFrame) -> Ranking:
        return replace(self, frame=df, is_checkpoint=False)

    def _settled(self) -> Ranking:
        """Checkpoint if needed, so sampling, counting and sorting do not each recompute the rows."""
        if self.is_checkpoint:
            return self
        df, row_count = materialize_and_count(self.frame)
        return replace(self, frame=df, size=row_count, is_checkpoint=True)

    def _value(self, column: str) -> Column:
        if dict(self.frame.dtypes)[column] in ("double", "float"):
            return F.when(~F.isnan(column), F.col(column))
        return F.col(column)

    def _slice(self, *extra_keys: Column) -> WindowSpec:
        return Window.partitionBy(*self.within, SLICE_COLUMN, *extra_keys)

    def _rank_in_slice(
        self, value: Column, order: SortOrder, *extra_keys: Column
    ) -> Column:
        sort_expr = (
            value.desc_nulls_last() if order.descending else value.asc_nulls_last()
        )
        window = self._slice(*extra_keys).orderBy(sort_expr)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    def _with_offsets(
        self,
        rows: DataFrame,
        key: Column,
        boundaries: SliceBoundaries,
        descending: bool,
    ) -> DataFrame:
        """Add each row's slice ID, slice row count (``_size``) and slice offset in its group (``_before``).

        The count and offset are null for rows with a null key.
        """
        slice_size = F.when(F.col(SLICE_COLUMN) != NO_KEY, F.count("*")).alias("_size")
        sizes_df = (
            boundaries.assign(self.frame, key)
            .groupBy(*self.within, SLICE_COLUMN)
            .agg(slice_size)
        )
        sliced_df = boundaries.assign(rows, key)
        if self.within:
            window = Window.partitionBy(*self.within).orderBy(
                F.desc(SLICE_COLUMN) if descending else SLICE_COLUMN
            )
            offsets_df = sizes_df.withColumn(
                "_before", F.sum("_size").over(window) - F.col("_size")
            )
            return lookup_join(
                sliced_df, offsets_df, [*self.within, SLICE_COLUMN], "left"
            )

        # Without groups there are only two counts per boundary, so inline them in the plan as literals.
        count_by_slice = dict(sizes_df.collect())
        counts = [
            count_by_slice.get(slice_id, 0)
            for slice_id in range(2 * len(boundaries.points) + 1)
        ]
        cumulative = [0, *accumulate(counts)]
        offsets = (
            [cumulative[-1] - subtotal for subtotal in cumulative[1:]]
            if descending
            else cumulative
        )
        return sliced_df.withColumns(
            {
                "_size": F.get(literal_array(counts, "array<bigint>"), SLICE_COLUMN),
                "_before": F.get(literal_array(offsets, "array<bigint>"), SLICE_COLUMN),
            }
        )

    def _with_sliced_rank(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        order: SortOrder,
        boundaries: SliceBoundaries,
    ) -> DataFrame:
        rows = self._with_offsets(rows, value, boundaries, order.descending)
        between_boundaries = F.col(SLICE_COLUMN) % 2 == 0
        # Nulls and rows tied on a boundary need no sorting, so they can be salted across tasks.
        salt = F.when(between_boundaries, 0).otherwise(
            F.hash(*self.frame.columns) % (len(boundaries.points) + 1)
        )
        local_rank = F.when(
            between_boundaries, self._rank_in_slice(value, order, salt)
        ).otherwise((F.col("_size") + 1) / 2)
        return rows.withColumn(name, F.col("_before") + local_rank).drop(
            "_before", "_size"
        )

    def _contenders(self, limit: int, score: str) -> Ranking:
        """Return a ranking of each group's ``limit`` lowest-scoring rows, including ties."""
        df = self._settled().frame
        scores_df = df.select(*self.within, score)
        top_scores_df = top_per_key(
            scores_df, self.within, [F.asc_nulls_last(score)], limit, "_position"
        )
        top_scores_df = top_scores_df.drop("_position").distinct()
        return Ranking.of(
            lookup_join(df, top_scores_df, scores_df.columns, "left_semi"), self.within
        )


def estimate_ranks(rows: DataFrame, **orders: SortOrder) -> DataFrame:
    """Add an approximate average rank column per keyword, for double columns without NaN.

    One pass builds a quantile sketch per column, and each value is then looked up in its sketch, so
    the rows are never shuffled. With n values, the rank error is less than n / 250 + 1.
    """
    probabilities = [(step + 0.5) / QUANTILE_STEPS for step in range(QUANTILE_STEPS)]
    sketches = rows.agg(
        *(
            F.struct(
                F.count(order.column),
                F.percentile_approx(order.column, probabilities, 10_000),
            )
            for order in orders.values()
        )
    ).first()
    for (name, order), (count, quantiles) in zip(orders.items(), sketches, strict=True):
        quantiles = quantiles or []
        points = sorted(set(quantiles))
        # Count the quantiles below each slice's values. Equal quantiles count as half.
        quantiles_below = [0.0]
        for point in points:
            left = bisect_left(quantiles, point)
            right = bisect_right(quantiles, point)
            quantiles_below += [(left + right) / 2, float(right)]
        value = F.col(order.column)
        rows = SliceBoundaries(points, ArrayType(DoubleType())).assign(rows, value)
        percentile = (
            F.get(literal_array(quantiles_below, "array<double>"), SLICE_COLUMN)
            / QUANTILE_STEPS
        )
        estimate = count * (1 - percentile if order.descending else percentile) + 0.5
        clamped_rank = F.greatest(F.lit(1.0), F.least(estimate, F.lit(float(count))))
        rows = rows.withColumn(name, F.when(value.isNotNull(), clamped_rank)).drop(
            SLICE_COLUMN
        )
    return rows
