"""Tests for the column functions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sharesift.functions import clock, finance, text, urls
from sharesift.operators.frames import create_small_df
from sharesift.settings import SiteConfig


def apply_column_function(spark, function, data_type, values):
    df = create_small_df(spark, f"i int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("i", function(F.col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            text.to_number,
            {"12": 12, "-1,234.50": -1234.5, "+007": 7, "1,000,000": 1e6},
            [
                "",
                "-",
                "(12)",
                "3d",
                "1e3",
                "nan",
                " 1",
                "1\n",
                "1,23",
                "1234,567",
                ".5",
                "5.",
                "٣",
            ],
        ),
        (
            text.to_count,
            {"0": 0, "007": 7, "999999999": 999_999_999},
            ["-1", "1.0", "1234567890"],
        ),
        (text.to_year, {"2024": 2024}, ["2024*", "24", "2,024"]),
        (
            text.to_day,
            {"07 Mar 2024": date(2024, 3, 7), "29 Feb 2024": date(2024, 2, 29)},
            [
                "29 Feb 2023",
                "7 Mar 2024",
                "07 MAR 2024",
                "07 March 2024",
                "01 Jan 0000",
                "Dec 2021",
            ],
        ),
        (
            text.clean_cell,
            {
                "1,234": "1234",
                "1,200.00 / 900.00": "1,200.00 / 900.00",
                "-": "-",
                "Na": "Na",
            },
            ["", "N/A", "n/a", "NA", "#N/A", "NaN", "nan", "NULL", "null"],
        ),
    ],
)
def test_text_parsing_is_strict(spark, function, accepted, refused):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert apply_column_function(spark, function, "string", expected) == list(
        expected.values()
    )


def test_epoch_nanos_round_trip_in_any_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    nanos = [1_710_037_800_000_001_000, -1000]
    assert (
        apply_column_function(spark, clock.epoch_nanos, "timestamp_ntz", timestamps)
        == nanos
    )
    assert (
        apply_column_function(spark, clock.from_epoch_nanos, "bigint", nanos)
        == timestamps
    )
    assert apply_column_function(
        spark, clock.epoch_nanos, "timestamp_ntz", [datetime(2263, 1, 1)]
    ) == [None]


def test_period_start_rounds_down_before_and_after_epoch(spark):
    def floor_to_hour(ts):
        return clock.period_start(ts, timedelta(hours=1))

    timestamps = [datetime(1969, 12, 31, 23, 59), datetime(2024, 3, 10, 2, 30)]
    assert apply_column_function(spark, floor_to_hour, "timestamp_ntz", timestamps) == [
        ts.replace(minute=0) for ts in timestamps
    ]


def test_url_keys_round_trip_unescaped(spark):
    site = SiteConfig(ratings_url="https://r.example/{}/views")
    keys = ["A&B", "JD.", "a/b", "{}"]
    built_urls = apply_column_function(
        spark, lambda key: urls.build_url(site.ratings_url, key), "string", keys
    )
    assert built_urls[0] == "https://r.example/A&B/views"
    assert (
        apply_column_function(
            spark,
            lambda url: urls.extract_url_key(site.ratings_url, url),
            "string",
            built_urls,
        )
        == keys
    )
    page_urls = [
        built_urls[0],
        "https://r.example/views",
        "https://market.example/company/X",
    ]
    kinds = apply_column_function(
        spark, lambda url: urls.classify_page_url(site, url), "string", page_urls
    )
    assert kinds == ["ratings", "other", "company"]


def test_valuation_matches_old_report_exactly(spark):
    rows = [(2596, 900, 980, 292), (1419, 77, 360, 221), (1311, 625, 98, 490)]
    companies_df = create_small_df(
        spark, "cap double, owed double, cash double, profit double", rows
    )
    ev = finance.enterprise_value(F.col("cap"), F.col("owed"), F.col("cash"))
    actual = companies_df.select(
        ev, finance.earnings_yield(F.col("profit"), ev)
    ).collect()
    assert dict(actual) == {
        2516: 11.605723370429253,
        1136: 19.454225352112676,
        1838: 26.659412404787812,
    }


@pytest.mark.parametrize(
    ("on_zero", "expected"),
    [("null", [None] * 4), ("infinity", [math.inf, -math.inf, None, None])],
)
def test_earnings_yield_with_zero_enterprise_value(spark, on_zero, expected):
    def compute_yield(profit):
        return finance.earnings_yield(profit, F.lit(-0.0), on_zero)

    assert (
        apply_column_function(spark, compute_yield, "double", [5, -5, 0, None])
        == expected
    )


def test_weighted_and_recorded_analyst_scores(spark):
    counts = [[8, 0, 5, 0, 1], [12, 0, 4, 3, 9], [1, 1, 1, 1, None]]

    def compute_scores(score_fn):
        return apply_column_function(
            spark,
            lambda col: score_fn([col[i] for i in range(5)]),
            "array<bigint>",
            counts,
        )

    assert compute_scores(finance.analyst_score) == [25, 1, None]
    assert compute_scores(finance.recorded_score) == ["888005", "121212004", None]
