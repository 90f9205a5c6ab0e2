"""Helpers for comparing Spark results with expected rows or a DuckDB reference query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the column names, types and rows match the result of the SQL query."""
    actual_table = actual.toArrow()
    expected_table = pa.table(connection.sql(sql))
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, sorted_rows(expected_table))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        numbers = [value for value in row if isinstance(value, int | float)]
        non_numeric = [
            "" if isinstance(value, int | float) else repr(value) for value in row
        ]
        return non_numeric, [
            math.inf if math.isnan(value) else round(value, 6) for value in numbers
        ]

    return sorted(map(tuple, rows), key=sort_key)
