"""Tests for HTML table extraction. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import time
from html import escape
from itertools import repeat
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharesift.operators.frames import create_small_df
from sharesift.pages.corpus import extract_cells, validate_pages_by_stage
from sharesift.schemas import CAPTURES, UNIVERSE
from sharesift.sources.html import parse_tables, with_tables
from tests.builders import CrawlBuilder, company_page, make_dataframe
from tests.compare import assert_rows_equal
from tests.slow_tables import parse_reference_tables

IGNORED_MARKUP = [
    "",
    "<br>",
    "<!-- <td>old</td></table> -->",
    "<script>x = '</td><table>'</script>",
    "<STYLE media=all>td>b{}</STYLE >",
    "<img alt='<td> > <!--'>",
    '<table style="color:red; DISPLAY : none"><tr><td>a<table><td>b</table></table>',
    "<table><tr><td> &nbsp;</td></tr></table>",
]
HTML_FRAGMENTS = [
    *("<table>", "</table>", "<TABLE border=0>", "<table style='display:none'>"),
    *("<thead>", "</thead>", "<tbody>", "<tr>", "</tr>", "<TR\n>"),
    *(
        "<td>",
        "</td>",
        "<th>",
        "</TH >",
        "<td rowspan=2>",
        '<th colspan="2" rowspan=3>',
    ),
    *(
        "<tr><td>",
        "</td><td>",
        "</td></tr>",
        "<b>",
        "</b>",
        "a",
        "é",
        " ",
        "&amp;",
        "&nbsp;",
        "1 < 2",
    ),
    *IGNORED_MARKUP,
]


def parse_grids(html):
    def expand_spans(cells, widths):
        return [
            text
            for text, width in zip(cells, widths or repeat(1), strict=False)
            for _ in range(width)
        ]

    return [
        [(y, is_header, expand_spans(*row)) for y, is_header, *row in table]
        for table in parse_tables(html)
    ]


def texts(html):
    return [[cells for _, _, cells in table] for table in parse_grids(html)]


def header_rows(html):
    return [row_idx for row_idx, is_header, _ in parse_grids(html)[0] if is_header]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("no tables <td>here</td></table>", []),
        (
            "<table><tr><td> a&nbsp;\n b<br>c&amp;lt; </td><td></td></tr></table>",
            [[["a bc&lt;", ""]]],
        ),
        ("<TABLE><TR><TD>a<TD>b<TR><TD>c", [[["a", "b"], ["c"]]]),
        (
            "<table><td>a</td>stray<td>1 < 2</td></tr><td>c</table>after",
            [[["a", "1 < 2"], ["c"]]],
        ),
        (
            "<table><caption>x</caption><tr></tr><tr><td>a</td></tr></table>",
            [[[], ["a"]]],
        ),
        (
            "<table><tr><td>a<table><tr><td>in</table>b</td></tr></table>",
            [[["ab"]], [["in"]]],
        ),
        ("<table><tr><td><table><tr><td>in</table></td></tr></table>", [[["in"]]]),
        ("<table><tr><td>a</td><td align='cut off", [[["a"]]]),
        ("<table><tr><td>a<!-- never closed <td>b", [[["a"]]]),
        (
            "<table title='display:none'><tr><td>a<track><tdx>b</td></tr></table>",
            [[["ab"]]],
        ),
        (
            "<table><tr><td colspan=2 rowspan='9'>a<td>b<tr><td>c</table>",
            [[list("aab"), list("aac")]],
        ),
        (
            "<table><tr><td>a<td>b<td ROWSPAN=2>c<tr><td>d</table>",
            [[list("abc"), ["d", None, "c"]]],
        ),
        (
            "<table><td colspan=0>a<td colspan=x>b<td data-colspan=3>c</table>",
            [[list("abc")]],
        ),
    ],
)
def test_extracts_cell_text(html, expected):
    assert texts(html) == expected


def test_detects_header_rows():
    assert header_rows("<table><tr><th>a<tr><th>b<tr><td>c<tr><th>d") == [0, 1]
    assert header_rows("<table><tr><th>a<td>b<tr><th>c") == []
    assert header_rows(
        "<table><tr><th>a<thead><tr><td>b</td></tr><tbody><tr><th>c"
    ) == [1]


@st.composite
def rendered_tables(draw):
    """Generate a text grid and its HTML, with mixed tag styles and ignorable markup inside the cells."""
    cell_texts = st.text(alphabet="ab1 <>&;\"'\n\xa0é", max_size=6)
    grid = [
        ["x"],
        *draw(st.lists(st.lists(cell_texts, min_size=1, max_size=4), max_size=4)),
    ]
    markup = "<table>"
    for cells in grid:
        markup += draw(st.sampled_from(["<tr>", "<tr>", "\n<TR class='a>b'>"]))
        for text in cells:
            split_idx = draw(st.integers(0, len(text)))
            markup += draw(
                st.sampled_from(
                    ["<td>", "<td>", "<TD nowrap>", '<td title="</table>">']
                )
            )
            markup += escape(text[:split_idx]) + draw(
                st.just("") | st.sampled_from(IGNORED_MARKUP)
            )
            markup += escape(text[split_idx:]) + draw(
                st.sampled_from(["</td>", "</td>", "</td >", ""])
            )
        markup += draw(st.sampled_from(["</tr>", ""]))
    return [
        [" ".join(text.split()) for text in cells] for cells in grid
    ], markup + "</table>"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(rendered_tables(), max_size=3), st.sets(st.integers(0, 3)))
def test_rendered_tables_round_trip(tables, positions):
    html = "<p>intro</p>".join(markup for _, markup in tables)
    assert texts(html) == [grid for grid, _ in tables]
    expected = [
        table if i in positions else None for i, table in enumerate(parse_tables(html))
    ]
    assert parse_tables(html, positions) == expected


def test_matches_reference_parser_on_malformed_html():
    rng = Random(7)
    for _ in range(20_000):
        html = "<table>" + "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(1, 25)))
        tables = parse_grids(html)
        actual = [
            {
                (y, x): (h, text)
                for y, h, cells in table
                for x, text in enumerate(cells)
                if text is not None
            }
            for table in tables
        ]
        assert actual == parse_reference_tables(html), html
        assert len(parse_tables(html, positions=())) == len(tables), html


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a",
        "<a b='",
        "<td ",
        "<!--",
        "<script>",
        "<table>",
        "<tr><td>a</td>",
        "</td><td>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    for suffix in ("", ">"):
        parse_tables("<table><tr><td>x" + piece * 50_000 + suffix)
    assert time.process_time() - start_time < 3


def test_parses_huge_colspan_without_expanding_it():
    html = "<table><td colspan=999999999 rowspan=2>x<td>y<tr><td>&#" + "9" * 5000
    rows = [
        (row_idx, False, ["x", last], [999_999_999, 1])
        for row_idx, last in enumerate("y\ufffd")
    ]
    assert parse_tables(html) == [rows]


def test_expands_spans_and_tolerates_invalid_pages(spark):
    span_html = "<table><td>a<td>b<td rowspan=2 colspan=2>c<tr><td>d"
    pages = [(1, span_html), (2, "<table><th>a<th>"), (3, None), (4, "")]
    df = create_small_df(spark, "id int, html string", pages)
    span_cells = [
        (0, 0, "a"),
        (0, 1, "b"),
        (1, 0, "d"),
        *((y, x, "c") for y in (0, 1) for x in (2, 3)),
    ]
    other_rows = [(2, 0, 0, 0, True, "a"), (2, 0, 0, 1, True, None), (4, *[None] * 5)]
    assert_rows_equal(
        extract_cells(df),
        [*((1, 0, y, x, False, text) for y, x, text in span_cells), *other_rows],
    )
    grid = with_tables(df).where("id = 1").selectExpr("tables[0].cells").first()[0]
    assert grid == [list("abcc"), ["d", None, "c", "c"]]

    wide_span_df = extract_cells(
        create_small_df(spark, "html string", [("<table><td colspan=6000000>x<td>y",)])
    )
    assert_rows_equal(
        wide_span_df.selectExpr("count(*)", "max(col_idx)"), [(6_000_001, 6_000_000)]
    )


def test_huge_colspan_in_unrelated_table_does_not_invalidate_page(spark):
    html = company_page() + "<table><tr><td colspan=9999999></td></tr></table>"
    captures_df = make_dataframe(
        spark, CAPTURES, CrawlBuilder().add("company", "A", html)
    )
    universe_df = make_dataframe(spark, UNIVERSE, [{"ticker": "A"}])
    validation_df = validate_pages_by_stage(universe_df, captures_df).select(
        "stage", "reason"
    )
    assert_rows_equal(
        validation_df,
        [("details", None), ("statements", None), ("ratings", "missing_page")],
    )
