"""Column selection, unions and joins with schema validation.

Spark silently ignores missing columns in a drop or rename. With scraped tables that hides schema
drift, so these helpers raise instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType


class SchemaError(ValueError):
    """Raised when a column is missing, unexpected or of the wrong type."""


def create_small_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid a Python worker stage on each use."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are safe in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame, raising ``SchemaError`` if any of the named columns is missing."""
    columns = set(df.columns)
    if missing := [name for name in names if name not in columns]:
        raise SchemaError(f"absent columns: {missing}")
    return df


def reject_extra_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame, raising ``SchemaError`` on extra columns that a write would lose."""
    allowed = set(names)
    if extra := [name for name in df.columns if name not in allowed]:
        raise SchemaError(f"columns that the table lacks: {extra}")
    return df


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    if df.columns == list(names):
        return df
    return require_columns(df, names).selectExpr(*map(quoted, names))


def remove_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    return require_columns(df, names).drop(*names)


def remove_column_at(df: DataFrame, position: int) -> DataFrame:
    """Drop the column at a zero-based position."""
    if not 0 <= position < len(df.columns):
        raise SchemaError(f"no column at position {position} of {df.columns}")
    return df.drop(df.columns[position])


def relabel(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns."""
    return require_columns(df, new_names).withColumnsRenamed(dict(new_names))


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front."""
    return keep_columns(
        df, [*names, *(name for name in df.columns if name not in names)]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and validate their data types."""
    df = keep_columns(df, schema.names)
    mismatches = [
        f"{expected.name} is {actual.dataType.simpleString()}, not {expected.dataType.simpleString()}"
        for expected, actual in zip(schema, df.schema, strict=True)
        if expected.dataType != actual.dataType
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.selectExpr(
        *(
            (
                "CASE WHEN abs({0}) < double('inf') THEN {0} END AS {0}".format(
                    quoted(field.name)
                )
                if isinstance(field.dataType, DoubleType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def array_to_columns(df: DataFrame, values: Column, names: Iterable[str]) -> DataFrame:
    """Add the elements of an array as columns with the given names."""
    elements = (f"_values[{i}] AS {name}" for i, name in enumerate(names))
    return df.withColumn("_values", values).selectExpr("*", *elements).drop("_values")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, keeping duplicates and first-seen column order. Missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Like ``union_by_name``, but append a ``tag`` column with the key of each row's source DataFrame."""
    union_df = union_by_name(
        df.withColumn(tag, F.lit(source)) for source, df in dfs.items()
    )
    return keep_columns(
        union_df, [*(name for name in union_df.columns if name != tag), tag]
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on a key, adding suffixes to overlapping non-key columns."""
    overlapping = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return left.join(right, key)
