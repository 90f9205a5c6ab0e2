"""Reshape parsed HTML tables with array functions.

A table is an array of rows, each with ``row_idx``, ``is_header`` and ``cells`` (see
``sources.html``). Each page remains a single Spark row until its values are extracted, so
transposing and pivoting across all companies requires no shuffle or join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.arrays import literal_array, evaluate_once, elements_at
from sharesift.functions.text import key_of, label_key, present
from sharesift.operators.lineage import materialize


def header(table: Column) -> Column:
    """Return the column names from the last header row, or null if there is no header."""
    return F.try_element_at(F.filter(table, lambda row: row.is_header), F.lit(-1)).cells


def body_rows(table: Column) -> Column:
    """Return the non-header rows."""
    return F.filter(table, lambda row: ~row.is_header)


def column_at(rows: Column, position: int) -> Column:
    """Return each row's cell at ``position``, or null where the row is too short."""
    return F.transform(rows, lambda row: F.get(row.cells, position))


def has_labels(cells: Column, labels: Iterable[str]) -> Column:
    """Check whether the cells contain all labels. Matching is case-sensitive and ignores whitespace."""
    missing_keys = F.array_except(_label_keys(labels), F.transform(cells, label_key))
    return F.array_size(missing_keys).eqNullSafe(0)


def label_positions(cells: Column, labels: Iterable[str]) -> Column:
    """Return the index of the first cell matching each label, or -1 if not found."""
    target_keys = _label_keys(labels)
    return evaluate_once(
        F.transform(cells, label_key),
        lambda keys: F.transform(
            target_keys, lambda key: F.array_position(keys, key).cast("int") - 1
        ),
    )


def block_values(table: Column, label_column: int, labels: Iterable[str]) -> Column:
    """Return the cell to the right of each label's first occurrence in a two-column block."""
    return evaluate_once(
        body_rows(table),
        lambda rows: elements_at(
            column_at(rows, label_column + 1),
            label_positions(column_at(rows, label_column), labels),
        ),
    )


def labelled_rows(table: Column, labels: Iterable[str]) -> Column:
    """Return the cells of the first body row that starts with each label."""
    return evaluate_once(
        body_rows(table),
        lambda rows: elements_at(
            rows.cells, label_positions(column_at(rows, 0), labels)
        ),
    )


def deduplicate_rows_by_label(table: Column, label_column: int) -> Column:
    """Deduplicate body rows by the label in ``label_column``, keeping the first occurrence."""
    return evaluate_once(
        F.transform(
            column_at(body_rows(table), label_column),
            lambda cell: label_key(present(cell)),
        ),
        lambda keys: F.filter(
            body_rows(table),
            lambda _, i: F.array_position(keys, F.get(keys, i)) == i + 1,
        ),
    )


def table_at(position: int) -> Column:
    """Return a parsed page's table at ``position``, or null if out of range."""
    return F.get("tables", position)


def rejection_reason(positions: Iterable[int], has_expected_labels: Column) -> Column:
    """Return the rejection reason for a parsed page, or null if it is valid.

    Tables are selected by position only. Validating their labels prevents a layout change from
    causing the wrong cells to be stored as figures.
    """
    return (
        F.when(F.col("tables").isNull(), "missing_page")
        .when(F.array_size("tables") <= max(positions), "missing_table")
        .when(~has_expected_labels, "missing_label")
    )


def _label_keys(labels: Iterable[str]) -> Column:
    return literal_array([key_of(label) for label in labels], "array<string>")


@dataclass(frozen=True)
class ParseResult:
    """The result of parsing pages of one kind: rows from valid pages, rejection reasons for the rest.

    ``pages`` has one row per page, with its input columns plus ``reason`` and ``content``.
    ``unpack`` expands the content into rows and columns.
    """

    pages: DataFrame
    unpack: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        parsed: DataFrame,
        reason: Column,
        content: Column,
        unpack: Callable[[DataFrame], DataFrame],
    ) -> ParseResult:
        """Validate parsed pages and keep only the required content from their tables."""
        validated = parsed.withColumns({"reason": reason, "content": content})
        return cls(validated.drop("tables"), unpack)

    @property
    def usable(self) -> DataFrame:
        """The valid pages before unpacking, one row per page."""
        return self.pages.where(F.col("reason").isNull()).drop("reason")

    @property
    def rows(self) -> DataFrame:
        """The rows unpacked from the valid pages."""
        return self.unpack(self.usable).drop("content")

    @property
    def rejects(self) -> DataFrame:
        """The pages rejected in full, with their rejection reasons."""
        return self.pages.where(F.col("reason").isNotNull()).drop("content")

    def materialized(self) -> ParseResult:
        """Return a materialized copy, so using both ``rows`` and ``rejects`` parses pages only once."""
        return replace(self, pages=materialize(self.pages))
