"""Infer column types from string values and reconcile schemas across batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.functions.text import is_number, remove_commas
from sharesift.operators.frames import quoted, union_by_name, union_with_tag

INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
NUMBER_TYPES = INTEGER_TYPES | {"float", "double"}
# Matches machine-formatted numbers: exponents are allowed, thousands separators are not.
NUMERIC_STRING_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in a single pass, returning one row per column with its inferred type.

    A column with any non-numeric value remains a string. Otherwise it is inferred as bigint if
    every value is a 64-bit integer, and as double if not.
    """
    text = F.col("text")
    numeric_text = F.when(is_number(text), remove_commas(text))
    cells = df.unpivot([], [quoted(name) for name in columns], "column_name", "text")
    # Add one null cell per column so that every column is profiled even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    cells = union_by_name([cells, placeholders]).withColumn("digits", numeric_text)
    number = F.col("digits").try_cast("double")
    non_numeric_value = F.col("offender")
    # Group by non-numeric text first: aggregating it with min() directly would force a sort of all cells.
    column_stats = (
        cells.groupBy("column_name", F.when(F.isnull("digits"), text).alias("offender"))
        .agg(
            F.count(text).alias("filled"),
            F.count(F.col("digits").try_cast("bigint")).alias("whole"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("filled"),
            F.sum("whole").alias("whole"),
            F.sum(
                F.when(non_numeric_value.isNull(), 0).otherwise(F.col("filled"))
            ).alias("not_numeric"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.min(non_numeric_value).alias("first_offender"),
        )
    )
    is_numeric = F.col("not_numeric") == 0
    inferred_type = F.when(~is_numeric, "string").when(
        F.col("whole") == F.col("filled"), "bigint"
    )
    return column_stats.select(
        "column_name",
        "filled",
        "not_numeric",
        inferred_type.otherwise("double").alias("inferred_type"),
        F.when(is_numeric, F.col("min_value")).alias("min_value"),
        F.when(is_numeric, F.col("max_value")).alias("max_value"),
        "first_offender",
    )


def apply_inferred_types(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast the columns that ``profile_text_columns`` inferred as numeric."""
    inferred_types = dict(profile.select("column_name", "inferred_type").collect())
    return df.withColumns(
        {
            name: remove_commas(F.col(quoted(name))).cast(dtype)
            for name, dtype in inferred_types.items()
            if dtype != "string"
        }
    )


class ColumnChange(NamedTuple):
    """A column that was ``added``, ``lost`` or ``retyped`` relative to the previous batch."""

    batch: object
    column: str
    change: str
    old_type: str | None
    new_type: str | None


def detect_schema_changes(batches: Mapping[object, DataFrame]) -> list[ColumnChange]:
    """Return the schema changes between consecutive batches."""
    changes = []
    schemas = [(batch, dict(df.dtypes)) for batch, df in batches.items()]
    for (_, old), (batch, new) in pairwise(schemas):
        for name in old | new:
            if old.get(name) != new.get(name):
                change = (
                    "added"
                    if name not in old
                    else "lost" if name not in new else "retyped"
                )
                changes.append(
                    ColumnChange(batch, name, change, old.get(name), new.get(name))
                )
    return changes


def union_batches(batches: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union batches with differing columns, column order and data types.

    Mixed integer types widen to bigint, and other mixed numeric types to double. A column that mixes
    numeric and string types becomes double only if all of its strings are numeric. Any other type
    conflict falls back to string to avoid data loss.
    """
    column_types: dict[str, set[str]] = {}
    for df in batches.values():
        for name, dtype in df.dtypes:
            column_types.setdefault(name, set()).add(dtype)
    type_conflicts = {
        name: dtypes for name, dtypes in column_types.items() if len(dtypes) > 1
    }
    non_numeric_cols = _find_non_numeric_columns(
        list(batches.values()), list(type_conflicts)
    )

    def resolve_common_type(name: str) -> str:
        if type_conflicts[name] <= INTEGER_TYPES:
            return "bigint"
        is_numeric = (
            type_conflicts[name] <= NUMBER_TYPES | {"string"}
            and name not in non_numeric_cols
        )
        return "double" if is_numeric else "string"

    def align_types(df: DataFrame) -> DataFrame:
        columns = type_conflicts.keys() & set(df.columns)
        return df.withColumns(
            {n: F.col(quoted(n)).cast(resolve_common_type(n)) for n in columns}
        )

    return union_with_tag(
        {batch: align_types(df) for batch, df in batches.items()}, tag_col
    )


def _find_non_numeric_columns(batches: list[DataFrame], columns: list[str]) -> set[str]:
    """Return the subset of ``columns`` that contain a non-numeric string in any batch."""
    unpivoted_dfs = [
        df.unpivot([], string_cols, "name", "text")
        for df in batches
        if (
            string_cols := [
                quoted(n)
                for n, dtype in df.dtypes
                if n in columns and dtype == "string"
            ]
        )
    ]
    if not unpivoted_dfs:
        return set()
    non_numeric_df = union_by_name(unpivoted_dfs).where(
        ~F.col("text").rlike(NUMERIC_STRING_PATTERN)
    )
    return {row.name for row in non_numeric_df.select("name").distinct().collect()}
