"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sharesift.operators.joins import BROADCAST_BYTES_KEY, lookup_join
from sharesift.operators.ranking import Ranking, largest_first
from sharesift.pages.companies import get_company_pages, parse_statements
from sharesift.run import RunContext
from sharesift.screens.first_stage import FACTORS, company_figures


@pytest.fixture
def run(spark, medium_dir, configure):
    """Return a run context with auto-broadcast disabled, so Spark plans joins as it would for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return RunContext(spark, medium_dir)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_screen_prunes_columns_and_applies_window_group_limit_before_shuffle(
    run, plan_of
):
    plan = plan_of(
        company_figures(run.history, run.statements).select("ticker", *FACTORS)
    )
    scanned_columns = [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"struct<(.*)>", plan)
    ]
    assert scanned_columns == [
        {"seq", "ticker", "snapshot_ts", "market_cap_m", "roce_pct"},
        {"ticker", "period_pos", "cash", "total_liabilities", "operating_profit"},
    ]
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_page_filters_are_pushed_down_and_html_is_shuffled_and_parsed_once(
    run, plan_of
):
    plan = plan_of(parse_statements(get_company_pages(run.universe, run.captures)).rows)
    after_parsing, before_parsing = plan.split("MapInArrow")
    assert "Exchange" not in after_parsing
    assert before_parsing.count("Exchange") == 2
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(url.*http_status,200", before_parsing
    )


@pytest.mark.usefixtures("sliced")
def test_large_ranking_is_partitioned_by_slice(run, plan_of):
    ranking = Ranking.of(run.history.select("seq", "roce_pct"))
    plan = plan_of(ranking.rank(rank=largest_first("roce_pct")).rows)
    assert re.findall(r"Exchange (\w+\(?\w*)", plan) == ["hashpartitioning(_slice"]


def test_lookup_join_broadcasts_small_tables_and_otherwise_salts_hot_keys(
    spark, run, plan_of, configure
):
    df = spark.range(9000).withColumn("key", F.greatest("id", F.lit(6000)))
    key_counts = df.groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(lookup_join(df, key_counts, ["key"]))

    configure(BROADCAST_BYTES_KEY, 1000)
    configure("spark.sql.adaptive.enabled", False)
    joined = lookup_join(df, key_counts, ["key"])
    assert "Broadcast" not in plan_of(joined)
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 3500
