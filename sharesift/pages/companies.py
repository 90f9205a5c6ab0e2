"""Parsers for company pages: the profile, two blocks of key figures, and annual statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.arrays import literal_array
from sharesift.functions.text import (
    clean_cell,
    key_of,
    label_key,
    present,
    to_number,
    to_year,
)
from sharesift.operators.frames import array_to_columns
from sharesift.operators.ranking import Ranking
from sharesift.pages import tables
from sharesift.pages.captures import join_latest_pages
from sharesift.pages.tables import ParseResult
from sharesift.settings import DEFAULT_SITE, SiteConfig
from sharesift.sources.html import with_tables

LEFT_LABEL_COLUMN, RIGHT_LABEL_COLUMN = 0, 2


def get_company_pages(
    universe: DataFrame, captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return ``ticker``, ``url`` and the latest ``html``, if any, for each company in the universe."""
    pages = join_latest_pages(
        universe.select("ticker"), captures, site.company_url, "ticker"
    )
    return pages.select("ticker", "url", "html")


def details_reason(site: SiteConfig) -> Column:
    """Return the rejection reason for a page's details, or null if they are valid.

    The page must have a profile with the name label and both blocks of key figures.
    """
    profile = tables.table_at(site.profile_table)
    figures = tables.table_at(site.key_figures_table)
    has_name_label = tables.has_labels(
        tables.column_at(tables.body_rows(profile), 0), [schemas.NAME_LABEL]
    )
    has_two_blocks = F.exists(
        figures, lambda row: F.size(row.cells) > RIGHT_LABEL_COLUMN + 1
    )
    positions = [site.profile_table, site.key_figures_table]
    return tables.rejection_reason(positions, has_name_label & has_two_blocks)


def statements_reason(site: SiteConfig) -> Column:
    """Return the rejection reason for a page's statements, or null if they are valid.

    The statement table must have a header and a reporting date label.
    """
    table = tables.table_at(site.statement_table)
    labels = tables.column_at(tables.body_rows(table), 0)
    has_date_label = tables.has_labels(
        labels, [schemas.STATEMENT_LINES["reporting_date"]]
    )
    return tables.rejection_reason(
        [site.statement_table], tables.header(table).isNotNull() & has_date_label
    )


def parse_details(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> ParseResult:
    """Parse the profile and key figures into one typed row per page.

    Each label is matched only within its own block.
    """
    parsed = with_tables(pages, {site.profile_table, site.key_figures_table})
    return ParseResult.of(
        parsed, details_reason(site), _extract_detail_cells(site), _cast_details
    )


def parse_statements(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> ParseResult:
    """Parse the statement table into one row per page and period, leaving line items as strings.

    Periods are keyed by ``period_pos``, counted from the left, because a year may be repeated.
    """
    parsed = with_tables(pages, {site.statement_table})
    return ParseResult.of(
        parsed,
        statements_reason(site),
        _extract_statement_cells(site),
        statement_periods,
    )


def parse_sections(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Extract the content and reasons of ``parse_details`` and ``parse_statements`` in a single parse."""
    sections = {
        "details_reason": details_reason(site),
        "details": _extract_detail_cells(site),
        "statements_reason": statements_reason(site),
        "statements": _extract_statement_cells(site),
    }
    parsed = with_tables(
        pages, {site.profile_table, site.key_figures_table, site.statement_table}
    )
    return parsed.withColumns(sections).drop("tables")


def get_section_result(sections: DataFrame, name: str) -> ParseResult:
    """Return the ``details`` or ``statements`` result from the output of ``parse_sections``."""
    pages = sections.selectExpr(
        "ticker", "url", f"{name}_reason AS reason", f"{name} AS content"
    )
    return ParseResult(
        pages, {"details": _cast_details, "statements": statement_periods}[name]
    )


def parse_all_figures(pages: DataFrame, site: SiteConfig = DEFAULT_SITE) -> ParseResult:
    """Parse figures into one row per page, block and label, including labels not in the history schema.

    If a label is duplicated within a block, the first occurrence is kept.
    """
    blocks = {
        "profile": (site.profile_table, LEFT_LABEL_COLUMN),
        "left": (site.key_figures_table, LEFT_LABEL_COLUMN),
        "right": (site.key_figures_table, RIGHT_LABEL_COLUMN),
    }

    def extract_pairs(block: str) -> Column:
        table_idx, label_column = blocks[block]
        return F.transform(
            tables.deduplicate_rows_by_label(tables.table_at(table_idx), label_column),
            lambda row: F.array(
                F.lit(block),
                F.get(row.cells, label_column),
                F.get(row.cells, label_column + 1),
            ),
        )

    parsed = with_tables(pages, {site.profile_table, site.key_figures_table})
    return ParseResult.of(
        parsed,
        details_reason(site),
        F.concat(*map(extract_pairs, blocks)),
        _explode_labelled_figures,
    )


def statement_periods(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Transpose the ``content`` column from ``parse_statements`` into one row per period."""
    periods = F.transform(
        F.slice("content.header", 2, F.size("content.header")),
        lambda heading, position: F.struct(
            position.alias("period_pos"),
            to_year(heading).alias("fiscal_year"),
            F.transform(
                "content.lines", lambda cells: F.get(cells, position + 1)
            ).alias("cells"),
        ),
    )
    inline_fn = F.inline_outer if keep_empty else F.inline
    periods_df = pages.select(*pages.drop("content").columns, inline_fn(periods))
    return array_to_columns(
        periods_df, F.transform("cells", clean_cell), schemas.STATEMENT_LINES
    ).drop("cells")


def extract_statement_items(
    pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per ticker, period and label with a value, including labels not in the schema.

    The output is in long format because the set of labels is not fixed. Duplicate labels keep their
    first occurrence. Headings that span the table are excluded.
    """
    table = tables.table_at(site.statement_table)
    deduplicated_rows = tables.deduplicate_rows_by_label(table, 0)
    label = present(F.get("cells", 0))
    cell = F.get("cells", F.col("period_pos") + 1)
    return (
        with_tables(pages, {site.statement_table})
        .where(statements_reason(site).isNull())
        .select(
            "ticker", tables.header(table).alias("header"), F.inline(deduplicated_rows)
        )
        .select(
            "*",
            F.posexplode(F.slice("header", 2, F.size("header"))).alias(
                "period_pos", "heading"
            ),
        )
        .select(
            "ticker",
            "period_pos",
            to_year(F.col("heading")).alias("fiscal_year"),
            label.alias("label"),
            F.when(cell != label, clean_cell(cell)).alias("value"),
        )
        .dropna(subset="value")
    )


def extract_statement_labels(
    pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the distinct labels in valid statement tables, numbered by first occurrence.

    ``known`` is false for labels whose figures the declared schema drops.
    """
    cells = tables.column_at(tables.body_rows(tables.table_at(site.statement_table)), 0)
    labels = F.filter(cells, lambda cell: present(cell).isNotNull())
    keys = F.col("keys")
    first_position = F.array_position(keys, F.col("label_key")).cast("int")
    occurrences = (
        with_tables(pages, {site.statement_table})
        .where(statements_reason(site).isNull())
        .select("ticker", labels.alias("labels"))
        .withColumn("keys", F.transform("labels", label_key))
        .withColumn("label_key", F.explode(F.array_distinct(keys)))
        .select(
            "label_key",
            F.struct(
                "ticker",
                first_position.alias("row"),
                F.element_at("labels", first_position).alias("label"),
            ).alias("sighting"),
            (F.size(keys) - F.size(F.array_remove(keys, F.col("label_key")))).alias(
                "times"
            ),
        )
    )
    label_stats = occurrences.groupBy("label_key").agg(
        F.min("sighting").alias("first"),
        F.count("*").alias("companies"),
        F.count_if(F.col("times") > 1).alias("repeated_in"),
    )
    ranking = Ranking.of(label_stats.select("*", "first.*"))
    return ranking.number("column_pos", ["ticker", "row"], start=0).rows.select(
        "label_key",
        "label",
        F.col("ticker").alias("first_ticker"),
        "column_pos",
        "companies",
        "repeated_in",
        F.col("label_key")
        .isin(*map(key_of, schemas.STATEMENT_LINES.values()))
        .alias("known"),
    )


def _extract_detail_cells(site: SiteConfig) -> Column:
    profile = tables.table_at(site.profile_table)
    figures = tables.table_at(site.key_figures_table)
    return F.concat(
        tables.block_values(figures, LEFT_LABEL_COLUMN, schemas.LEFT_BLOCK.values()),
        tables.block_values(profile, LEFT_LABEL_COLUMN, schemas.PROFILE.values()),
        tables.block_values(figures, RIGHT_LABEL_COLUMN, schemas.RIGHT_BLOCK.values()),
    )


def _extract_statement_cells(site: SiteConfig) -> Column:
    table = tables.table_at(site.statement_table)
    return F.struct(
        tables.header(table).alias("header"),
        tables.labelled_rows(table, schemas.STATEMENT_LINES.values()).alias("lines"),
    )


def _explode_labelled_figures(pages: DataFrame) -> DataFrame:
    block_schemas = {
        "profile": schemas.PROFILE,
        "left": schemas.LEFT_BLOCK,
        "right": schemas.RIGHT_BLOCK,
    }
    column_by_key = {
        f"{block} {key_of(label)}": name
        for block in block_schemas
        for name, label in block_schemas[block].items()
    }
    keys, names = (
        literal_array(list(items), "array<string>")
        for items in (column_by_key, column_by_key.values())
    )
    block, label, value = (F.col("pair")[i] for i in range(3))
    lookup_key = F.concat_ws(" ", block, label_key(label))
    return (
        pages.select("ticker", F.explode("content").alias("pair"))
        .where(
            present(label).isNotNull() & (lookup_key != f"profile {schemas.NAME_LABEL}")
        )
        .select(
            "ticker",
            block.alias("block"),
            label_key(label).alias("label_key"),
            label.alias("label"),
            F.map_from_arrays(keys, names)[lookup_key].alias("column_name"),
            present(value).alias("value_text"),
            to_number(value).alias("value_number"),
        )
    )


def _cast_details(pages: DataFrame) -> DataFrame:
    typed_arrays = {
        "_texts": F.transform("content", present),
        "_numbers": F.transform("content", to_number),
    }
    select_exprs = (
        f"{'_texts' if name in schemas.TEXT_DETAILS else '_numbers'}[{i}] AS {name}"
        for i, name in enumerate(schemas.COMPANY_DETAILS)
    )
    return (
        pages.withColumns(typed_arrays)
        .selectExpr("*", *select_exprs)
        .drop(*typed_arrays)
    )
