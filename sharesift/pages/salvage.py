"""Recover figures from pages that the collectors rejected.

Collectors require exact positions and labels, because a wrong figure is worse than a missing
one. This module identifies tables by their content and fuzzy-matches labels to known ones. Each
figure includes its match metadata so that it can be reviewed before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.arrays import literal_array
from sharesift.functions.text import clean_cell
from sharesift.functions.urls import matches_template, extract_url_key
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize
from sharesift.operators.selection import first_per_key, last_per_key
from sharesift.pages import tables
from sharesift.pages.captures import CAPTURE_ORDER, is_good
from sharesift.pages.corpus import validate_pages_by_stage
from sharesift.settings import DEFAULT_SITE, SiteConfig
from sharesift.sources.html import with_tables

# The tables that each collector stage reads, with their known labels.
SECTIONS = {
    "details": {
        "profile": {"name": schemas.NAME_LABEL, **schemas.PROFILE},
        "key_figures": {**schemas.LEFT_BLOCK, **schemas.RIGHT_BLOCK},
    },
    "statements": {"statement": schemas.STATEMENT_LINES},
    "ratings": {"ratings": schemas.RATING_LINES},
}
# Alternative labels that the sites have used for these columns.
LABEL_ALIASES = {
    "name": "Company",
    "sector": "Industry",
    "activity": "Business",
    "roce_pct": "Return on capital (%)",
    "reporting_date": "Period end",
    "turnover": "Revenue",
    "operating_profit": "Operating income",
    "hold_count": "Neutral",
}
KNOWN_LABELS = [
    {"stage": stage, "section": section, "column_name": column, "label": label}
    for stage, sections in SECTIONS.items()
    for section, labels in sections.items()
    for column, canonical_label in labels.items()
    for label in filter(None, (canonical_label, LABEL_ALIASES.get(column)))
]
MIN_SIMILARITY = 0.8
MIN_LABELS_PER_TABLE = 2


def salvage_figures(
    universe: DataFrame, captures: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per figure recovered from a page that a stage rejected.

    ``column_name`` is the target column, ``table_idx`` and ``label`` identify the source, and
    ``likeness`` is the label's similarity to the known label (at most 1). Statements and ratings
    yield one figure per ``period_pos``, with its column header in ``period``.
    """
    return _extract_figures(
        _get_rejected_pages(universe, captures, site), ["ticker", "stage", "reason"]
    )


def salvage_quarantined_pages(
    pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Like ``salvage_figures``, but for company and ratings pages quarantined by earlier runs.

    Pages are keyed by ``reject_id`` and ``fetched_at``. Pages quarantined more than once are deduplicated,
    keeping the lowest ID. Pages without HTML and pages of other kinds are skipped.
    """
    url = F.col("url")
    templates = (site.company_url, site.ratings_url)
    ticker = F.coalesce(
        *(
            F.when(matches_template(tmpl, url), extract_url_key(tmpl, url))
            for tmpl in templates
        )
    )
    ticker_pages = pages.withColumn("ticker", ticker).dropna(subset=["ticker", "html"])
    parsed = with_tables(
        first_per_key(ticker_pages, ["url", "fetched_at", "html"], ["reject_id"])
    )
    is_company = matches_template(site.company_url, url)
    stages = F.when(is_company, F.lit(["details", "statements"])).otherwise(
        F.lit(["ratings"])
    )
    pages_with_stage = parsed.withColumn("stage", F.explode(stages))
    return _extract_figures(
        pages_with_stage, ["reject_id", "ticker", "fetched_at", "stage"]
    )


def likeness(candidate: Column, known: Column) -> Column:
    """Return the normalized Levenshtein similarity of two labels.

    Only letters and digits are compared, ignoring case and any unit in parentheses.
    """
    candidate, known = (
        F.regexp_replace(F.lower(label), r"\([^)]*\)|[^\p{L}\p{N}]", "")
        for label in (candidate, known)
    )
    return 1 - F.levenshtein(candidate, known) / F.greatest(
        F.length(candidate), F.length(known)
    )


def _extract_figures(pages: DataFrame, page_keys: list[str]) -> DataFrame:
    """Extract figures from each page's ``tables``. ``page_keys`` uniquely identify a row of ``pages``."""
    candidates = materialize(_extract_label_candidates(pages, page_keys))
    labels = materialize(candidates.select("stage", "label").distinct())
    matched = lookup_join(candidates, _fuzzy_match_labels(labels), labels.columns)

    section_keys = [*page_keys, "section"]
    match_order = [F.desc("likeness"), "row_idx", "label_column"]
    matched = first_per_key(
        matched, [*section_keys, "table_idx", "column_name"], match_order
    )
    table_rank_window = Window.partitionBy(*section_keys).orderBy(
        F.desc("labels"), "table_idx"
    )
    best_table_matches = (
        matched.withColumn(
            "labels", F.count("*").over(Window.partitionBy(*section_keys, "table_idx"))
        )
        .withColumn("choice", F.rank().over(table_rank_window))
        .where((F.col("choice") == 1) & (F.col("labels") >= MIN_LABELS_PER_TABLE))
    )
    has_periods = F.col("stage") != "details"
    return (
        best_table_matches.select("*", F.posexplode("cells").alias("position", "cell"))
        .select(
            *page_keys,
            "column_name",
            F.when(has_periods, F.col("position")).alias("period_pos"),
            F.when(has_periods, F.get("header", F.col("position") + 1)).alias("period"),
            clean_cell(F.col("cell")).alias("value"),
            "table_idx",
            "label",
            "likeness",
        )
        .dropna(subset="value")
    )


def _get_rejected_pages(
    universe: DataFrame, captures: DataFrame, site: SiteConfig
) -> DataFrame:
    """Return one row per current page and stage that rejects it, with all tables parsed."""
    rejects = validate_pages_by_stage(universe, captures, site).dropna(subset="reason")
    rejected_captures = lookup_join(
        captures.where(is_good()),
        rejects.select("url").distinct(),
        ["url"],
        "left_semi",
    )
    return with_tables(last_per_key(rejected_captures, ["url"], CAPTURE_ORDER)).join(
        rejects, "url"
    )


def _extract_label_candidates(pages: DataFrame, page_keys: list[str]) -> DataFrame:
    """Return one row per candidate label, with its values in ``cells``.

    Details use label/value column pairs. In other stages, the first cell of a row is the label
    and the remaining cells are its values.
    """
    is_paired_layout = F.col("stage") == "details"
    label_column = F.col("label_column")
    slice_length = F.when(is_paired_layout, 1).otherwise(F.size("cells"))
    return (
        pages.select(*page_keys, F.posexplode("tables").alias("table_idx", "table"))
        .select(
            *page_keys,
            "table_idx",
            tables.header(F.col("table")).alias("header"),
            F.inline("table"),
        )
        .where(~F.col("is_header"))
        .select("*", F.posexplode("cells").alias("label_column", "label"))
        .where(F.when(is_paired_layout, label_column % 2).otherwise(label_column) == 0)
        .where(F.col("label").rlike(r"\p{L}"))
        .withColumn("cells", F.slice("cells", label_column + 2, slice_length))
    )


def _fuzzy_match_labels(labels: DataFrame) -> DataFrame:
    """Map each label to the section and column of the most similar known label in its stage.

    Labels scoring below ``MIN_SIMILARITY`` are dropped.
    """
    schema = (
        "array<struct<stage:string, section:string, column_name:string, label:string>>"
    )
    stage_labels = F.filter(
        literal_array(KNOWN_LABELS, schema), lambda known: known.stage == F.col("stage")
    )
    scored = F.transform(
        stage_labels,
        lambda known: F.struct(
            likeness(F.col("label"), known.label).alias("likeness"),
            known.section.alias("section"),
            known.column_name.alias("column_name"),
        ),
    )
    best_matches = labels.withColumn("best", F.array_max(scored)).select(
        "stage", "label", "best.*"
    )
    return best_matches.where(F.col("likeness") >= MIN_SIMILARITY)
