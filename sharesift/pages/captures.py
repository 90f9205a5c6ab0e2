"""Filtering and deduplication of page captures by URL.

A capture is *successful* if it has HTTP status 200 and non-null HTML. A URL's *latest page* is its
successful capture with the greatest ``fetched_at``, then ``capture_id``, regardless of content.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.clock import epoch_micros, duration_to_micros
from sharesift.functions.urls import matches_template, extract_url_key, build_url
from sharesift.operators.frames import union_by_name
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize_and_measure
from sharesift.operators.ranking import Ranking
from sharesift.operators.selection import last_per_key
from sharesift.settings import DEFAULT_SITE, SiteConfig

CAPTURE_ORDER = ("fetched_at", "capture_id")


def is_good() -> Column:
    """Return whether a capture was successful. The result is never null."""
    return F.col("http_status").eqNullSafe(200) & F.col("html").isNotNull()


def filter_successful_captures(
    captures_df: DataFrame, template: str, key: str
) -> DataFrame:
    """Return successful captures matching a URL template, with the URL key in the ``key`` column."""
    url = F.col("url")
    return captures_df.where(matches_template(template, url) & is_good()).select(
        extract_url_key(template, url).alias(key), "url", *CAPTURE_ORDER, "html"
    )


def get_latest_pages(captures_df: DataFrame, template: str, key: str) -> DataFrame:
    """Return the latest page for each URL that matches a template."""
    return last_per_key(
        filter_successful_captures(captures_df, template, key), [key], CAPTURE_ORDER
    )


def get_latest_pages_per_day(
    captures_df: DataFrame, template: str, key: str, date_col: str
) -> DataFrame:
    """Like ``get_latest_pages``, but per day, with the fetch date in ``date_col``."""
    dated_df = filter_successful_captures(captures_df, template, key).withColumn(
        date_col, F.to_date("fetched_at")
    )
    return last_per_key(dated_df, [key, date_col], CAPTURE_ORDER)


def join_latest_pages(
    df: DataFrame, captures_df: DataFrame, template: str, key: str
) -> DataFrame:
    """Add each row's URL and left join its latest page, leaving nulls if there is none.

    The join reuses the deduplication shuffle, so the HTML is shuffled only once.
    """
    pages_df = get_latest_pages(captures_df, template, key).drop("url")
    with_url_df = df.withColumn("url", build_url(template, F.col(key)))
    return with_url_df.join(pages_df.hint("merge"), key, "left")


def build_page_urls(
    df: DataFrame, key: str, kinds: Sequence[str], site: SiteConfig
) -> DataFrame:
    """Return ``kind``, ``page_key`` and ``url`` for each input row and page kind."""
    return union_by_name(
        df.select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("page_key"),
            build_url(site.template(kind), F.col(key)).alias("url"),
        )
        for kind in kinds
    )


def look_up_pages(
    index_sources_df: DataFrame,
    universe_df: DataFrame,
    captures_df: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return every page the jobs require, with its attempt count and latest successful capture."""
    required_df = build_page_urls(
        index_sources_df, "index_code", ["members", "figures"], site
    ).unionByName(build_page_urls(universe_df, "ticker", ["company", "ratings"], site))
    metadata = F.struct(
        *CAPTURE_ORDER, F.octet_length("html").cast("bigint").alias("html_bytes")
    )
    url_stats_df = (
        captures_df.select("url", F.when(is_good(), metadata).alias("good"))
        .groupBy("url")
        .agg(F.count("*").alias("attempts"), F.max("good").alias("current"))
    )
    return required_df.join(url_stats_df, "url", "left").select(
        *required_df.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "current.capture_id",
        "current.fetched_at",
        "current.html_bytes",
    )


def find_pages_to_refetch(
    universe_df: DataFrame,
    captures_df: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
    max_age: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return company and ratings pages that were never attempted, failed their last fetch or are stale.

    Age is relative to the latest capture of any URL, so the result does not depend on wall-clock time.
    """
    attempts_df, metrics = materialize_and_measure(
        captures_df.select(
            "url", F.struct(*CAPTURE_ORDER).alias("at"), is_good().alias("is_good")
        ),
        newest=F.max(epoch_micros(F.col("at.fetched_at"))),
    )
    latest_df = attempts_df.groupBy("url").agg(
        F.max("at").alias("last"),
        F.max(F.when(F.col("is_good"), F.col("at"))).alias("last_good"),
    )
    last_failed = ~F.col("last").eqNullSafe(F.col("last_good"))
    failures_df = (
        lookup_join(
            attempts_df.where(~F.col("is_good")), latest_df.where(last_failed), ["url"]
        )
        .where(F.col("last_good").isNull() | (F.col("at") > F.col("last_good")))
        .groupBy("url")
        .agg(F.count("*").alias("failures"))
    )
    stale_cutoff = (metrics["newest"] or 0) - duration_to_micros(max_age)
    reason = (
        F.when(F.col("last").isNull(), "never_tried")
        .when(last_failed, "last_failed")
        .when(epoch_micros(F.col("last.fetched_at")) < stale_cutoff, "stale")
    )
    refetch_df = (
        build_page_urls(universe_df, "ticker", ["company", "ratings"], site)
        .join(latest_df, "url", "left")
        .join(failures_df, "url", "left")
        .select(
            F.col("page_key").alias("ticker"),
            "kind",
            "url",
            reason.alias("reason"),
            F.col("last_good.fetched_at").alias("last_good_at"),
            F.coalesce("failures", F.lit(0)).alias("failures_since"),
        )
        .where(F.col("reason").isNotNull())
    )
    return (
        Ranking.of(refetch_df)
        .number("queue_pos", ["ticker", "kind"])
        .ordered_by("queue_pos")
    )
