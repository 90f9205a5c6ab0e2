"""Parse HTML tables into grids of cell text. This is the only page-parsing step that runs in Python.

Header, label and number extraction and all validation run on these grids using native Spark functions
(see ``pages.tables``).
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Collection, Iterator
from functools import partial
from html import unescape
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from sharesift.session import set_default_arrow_batch_size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_TYPE = pa.struct(
    {
        "row_idx": pa.int32(),
        "is_header": pa.bool_(),
        "cells": pa.list_(pa.string()),
        "widths": pa.list_(pa.int64()),
    }
)
TABLES_TYPE = pa.list_(pa.list_(ROW_TYPE))
# Limit the batch size: as Python objects, cells use many times more memory than the source HTML.
CELLS_PER_BATCH = 100_000

REGEX_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
STRUCTURE_RE = re.compile(
    rf"""<(?!/?t[dr]>)(?:
        !-- .*? (?:-->|\Z)
      | script(?=[\s/>]) .*? (?:</script\s*>|\Z)
      | style(?=[\s/>]) .*? (?:</style\s*>|\Z)
      | ( /?table(?=[\s/>]) | /?[a-z][^\s/<>]*+(?=[\s/]) ) ({ATTRIBUTES_PATTERN}) (>|\Z)
    )""",
    REGEX_FLAGS,
)
# The next three regexes only run on ``_iter_visible_tables`` output, where spans are the only attributes.
GRID_TAG_PATTERN = r"/?t(?:[dhr]|head|body|foot)(?=[ >])"
OTHER_TAG_RE = re.compile(rf"<(?!{GRID_TAG_PATTERN}) [a-z!?/][^>]*+ >?", REGEX_FLAGS)
BEGINS_WITH_TEXT_RE = re.compile(
    r"(?:<t(?:r|head|body)>)*+ <t[dh]\b[^>]*+> (?:<(?!t)\w+>)*+ \w", REGEX_FLAGS
)
TABLE_TOKEN_RE = re.compile(
    rf"""<(?:
        (?-i: tr><td> ( (?:[^<]*+</td>(?:</tr><tr>)?<td>)* [^<]*+ ) </td></tr> )  # plain rows
      | ({GRID_TAG_PATTERN}) (?:[ ]rowspan=(\d+)[ ]colspan=(\d+))? >                      # or one tag
        ( (?:[^<]++|<(?!{GRID_TAG_PATTERN}))*+ ) (?:</t[dh]>)?                            # and its text
    )""",
    REGEX_FLAGS,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_RE = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
SPAN_RE = re.compile(r"\s*0*([1-9][0-9]{0,8})")
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

Cells = list[str | None]
Grid = list[tuple[int, bool, Cells, list[int] | None]]
# Start column (inclusive), end column (exclusive) and cell text.
CellRange = tuple[int, int, str | None]
Spans = dict[tuple[int, int], tuple[int, int]]


def parse_tables(
    html: str, positions: Collection[int] | None = None
) -> list[Grid | None]:
    """Parse a page's tables in start-tag order, each as rows of (row_idx, is_header, cells, widths).

    Hidden tables, tables with no text of their own, and markup in comments, scripts and styles are
    not assigned a position. An empty cell is ``""`` and a missing cell is None. Rows with spans include
    ``widths``, the number of columns each cell covers, so the cost is independent of span width.
    Tables not in ``positions`` are returned as None.
    """
    tables: list[Grid | None] = []
    for markup in _iter_visible_tables(html):
        is_selected = positions is None or len(tables) in positions
        if not is_selected and BEGINS_WITH_TEXT_RE.match(markup):
            tables.append(None)
            continue
        rows, header_rows, spans = _parse_cells(markup)
        if any(map(any, rows)):
            tables.append(
                _build_grid(rows, header_rows, spans) if is_selected else None
            )
    return tables


def _iter_visible_tables(html: str) -> Iterator[str]:
    """Return each visible table's markup without nested tables, comments, scripts, styles or unused attributes."""
    visible_tables: list[list[str]] = []
    parent_stack: list[tuple[list[str], bool]] = []
    fragments, is_hidden = [], False
    for name, attributes, is_complete, trailing_markup in batched(
        STRUCTURE_RE.split(html)[1:], 4
    ):
        tag = name.lower() if is_complete else None
        if tag == "table":
            parent_stack.append((fragments, is_hidden))
            fragments = []
            if attributes and HIDDEN_STYLE_RE.search(
                _get_attribute(attributes, "style")
            ):
                is_hidden = True
            if not is_hidden:
                visible_tables.append(fragments)
        elif tag == "/table":
            fragments, is_hidden = (
                parent_stack.pop() if parent_stack else (fragments, is_hidden)
            )
        elif tag and "span" in attributes.lower():
            rowspan = _parse_span(attributes, "rowspan")
            colspan = _parse_span(attributes, "colspan")
            fragments.append(f"<{tag} rowspan={rowspan} colspan={colspan}>")
        elif tag:
            fragments.append(f"<{tag}>")
        fragments.append(trailing_markup)
    return map("".join, visible_tables)


def _parse_cells(markup: str) -> tuple[list[Cells], set[int], Spans]:
    """Return the cells in source order, the header row indices and the cell spans."""
    rows: list[Cells] = []
    spans: Spans = {}
    thead_rows: set[int] = set()
    has_thead = in_thead = in_row = False
    first_td_row = sys.maxsize
    for plain_rows, tag, rowspan, colspan, text in TABLE_TOKEN_RE.findall(
        OTHER_TAG_RE.sub("", markup)
    ):
        tag, prev_row_count = tag.lower(), len(rows)
        if not tag:
            rows += _split_plain_rows(plain_rows)
            first_td_row, in_row = min(first_td_row, prev_row_count), False
        elif tag == "td" or tag == "th":
            if not in_row:
                rows.append([])
            if tag == "td":
                first_td_row = min(first_td_row, len(rows) - 1)
            if rowspan:
                spans[len(rows) - 1, len(rows[-1])] = int(rowspan), int(colspan)
            rows[-1].append(_normalise_cell_text(text))
            in_row = True
        elif tag == "tr":
            rows.append([])
            in_row = True
        elif tag != "/td" and tag != "/th":
            in_row = False
            in_thead = tag == "thead" or (in_thead and tag == "/tr")
            has_thead |= in_thead
        if in_thead:
            thead_rows.update(range(prev_row_count, len(rows)))
    header_rows = (
        thead_rows
        if has_thead
        else {i for i, cells in enumerate(rows[:first_td_row]) if cells}
    )
    return rows, header_rows, spans


def _normalise_cell_text(text: str) -> str:
    return " ".join(
        unescape(LONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text).split()
    )


def _split_plain_rows(markup: str) -> list[Cells]:
    """Split rows with string methods, a fast path for the common case of bare ``td`` cells with clean text."""
    rows = [row.split("</td><td>") for row in markup.split("</td></tr><tr><td>")]
    delimited = f">{markup}<"
    if delimited.isprintable() and not any(
        map(delimited.__contains__, ("&", "> ", " <", "  "))
    ):
        return rows
    return [list(map(_normalise_cell_text, cells)) for cells in rows]


def _build_grid(rows: list[Cells], header_rows: set[int], spans: Spans) -> Grid:
    """Resolve spans into a grid. Each cell starts in the first free column; earlier cells take precedence."""
    grid: Grid = []
    rows_with_spans = {row_idx for row_idx, _ in spans}
    active_spans: list[tuple[int, CellRange]] = []
    for row_idx, cells in enumerate(rows):
        active_spans = active_spans and [
            (last_row, span) for last_row, span in active_spans if last_row >= row_idx
        ]
        if not active_spans and row_idx not in rows_with_spans:
            grid.append((row_idx, row_idx in header_rows, cells, None))
            continue
        ranges: list[CellRange] = []
        for _, span in active_spans:
            _fill_gaps(ranges, *span)
        col_idx = range_idx = 0
        for cell_idx, text in enumerate(cells):
            while range_idx < len(ranges) and ranges[range_idx][0] == col_idx:
                col_idx = ranges[range_idx][1]
                range_idx = range_idx + 1
            rowspan, colspan = spans.get((row_idx, cell_idx), (1, 1))
            _fill_gaps(ranges, col_idx, col_idx + colspan, text)
            active_spans.append(
                (row_idx + rowspan - 1, (col_idx, col_idx + colspan, text))
            )
        _fill_gaps(ranges, 0, ranges[-1][1], None)
        widths = [end - start for start, end, _ in ranges]
        grid.append(
            (row_idx, row_idx in header_rows, [text for *_, text in ranges], widths)
        )
    return grid


def _fill_gaps(ranges: list[CellRange], start: int, end: int, text: str | None) -> None:
    """Insert ``text`` into the sorted ``ranges`` for all unoccupied columns in ``[start, end)``."""
    idx = bisect_right(ranges, start, key=itemgetter(1))
    while start < end:
        gap_end = min(ranges[idx][0], end) if idx < len(ranges) else end
        if start < gap_end:
            ranges.insert(idx, (start, gap_end, text))
        start, idx = ranges[idx][1], idx + 1


def _get_attribute(attributes: str, name: str) -> str:
    for attribute_name, *value_groups in ATTRIBUTE_RE.findall(attributes):
        if attribute_name.lower() == name:
            return "".join(value_groups)
    return ""


def _parse_span(attributes: str, name: str) -> int:
    match = SPAN_RE.match(_get_attribute(attributes, name))
    return int(match[1]) if match else 1


def _parse_batches(
    positions: Collection[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, parsed, cell_count = 0, [], 0
        for end, html in enumerate(batch.column("html"), 1):
            page = html.as_py()
            parsed.append(
                None
                if page is None
                else parse_tables(page.decode(errors="replace"), positions)
            )
            cell_count += sum(
                1 + len(row[2]) for table in parsed[-1] or () if table for row in table
            )
            if cell_count >= CELLS_PER_BATCH or end == len(batch):
                yield batch[start:end].append_column(
                    "tables", pa.array(parsed, TABLES_TYPE)
                ).drop_columns("html")
                start, parsed, cell_count = end, [], 0


def with_packed_tables(
    pages: DataFrame, positions: Collection[int] | None = None
) -> DataFrame:
    """Replace the ``html`` column with a parsed ``tables`` column, without a shuffle.

    ``tables`` holds the output of ``parse_tables``, or null for a null page; any non-null text is accepted.
    Spark cannot push a projection into Python, so pass ``positions`` to avoid serializing unused tables
    back to the JVM. Pages are sent to Python in batches of a few megabytes, regardless of partition size.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    schema = StructType(list(pages.drop("html").schema)).add(
        "tables", from_arrow_type(TABLES_TYPE)
    )
    binary_df = pages.withColumn("html", F.col("html").cast("binary"))
    return binary_df.mapInArrow(partial(_parse_batches, positions), schema)


def with_tables(
    pages: DataFrame, positions: Collection[int] | None = None
) -> DataFrame:
    """Like ``with_packed_tables``, but repeat each cell in every column it spans."""

    def expand_spans(row: Column) -> Column:
        repeated = F.zip_with(
            row.cells, row.widths, lambda text, n: F.array_repeat(text, n.cast("int"))
        )
        cells = F.coalesce(F.flatten(repeated), row.cells)
        return F.struct(
            row.row_idx.alias("row_idx"),
            row.is_header.alias("is_header"),
            cells.alias("cells"),
        )

    tables = F.transform("tables", lambda table: F.transform(table, expand_spans))
    # Wrap the expression in a generator (explode) so it is not recomputed for each downstream filter.
    return with_packed_tables(pages, positions).withColumn(
        "tables", F.explode(F.array(tables))
    )
