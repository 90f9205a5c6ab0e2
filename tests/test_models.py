"""Tests for models and approximations against held-out labels and pandas reference results."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharesift.catalog import get_reference_sql
from sharesift.history.prices import compute_forward_returns
from sharesift.history.queries import approx_ratio_quantiles
from sharesift.history.snapshots import latest_snapshots
from sharesift.models import descriptions, queries, structure, valuation
from sharesift.models.themes import discover_themes
from sharesift.operators.frames import create_small_df
from sharesift.operators.joins import BROADCAST_BYTES_KEY
from sharesift.plans.maintain import approx_ticker_coverage
from sharesift.research.replay import compute_monthly_scores
from sharesift.run import RunContext
from sharesift.screens.first_stage import company_figures
from sharesift.screens.queries import approx_market_ranks
from sharesift.settings import Settings
from sharesift.sources.store import TableStore
from tests.compare import assert_rows_equal, connect, sorted_rows

DESCRIPTIONS_SCHEMA = "ticker string, sector string, activity string"


@pytest.fixture
def run(spark, medium_dir):
    return RunContext(spark, medium_dir)


def stated(data_dir, query_name):
    return connect(data_dir).sql(get_reference_sql(query_name)).df()


def test_sector_classifier_is_accurate_and_writes_accuracy_table(
    spark, medium_dir, tmp_path
):
    result = queries.sector_from_activity(
        spark, medium_dir, Settings(store=str(tmp_path))
    ).toPandas()
    labelled = result.dropna(subset="sector")
    assert len(result) == stated(medium_dir, "latest_snapshot").activity.count()
    assert (labelled.sector == labelled.predicted_sector).mean() > 0.75
    assert set(result.predicted_sector) <= set(labelled.sector)
    assert result.confidence.between(0, 1).all()
    assert (
        TableStore(spark, str(tmp_path)).read("sector_accuracy").count()
        == labelled.sector.nunique()
    )


def test_sector_predictions_have_no_label_leakage(spark):
    rows = [(f"M{n}", "mining", "Digs ZINC ore") for n in range(20)]
    rows += [(f"S{n}", "shops", "sells toys") for n in range(20)]
    rows += [
        ("ODD", "unique", "zinc " * 500),
        ("NEW", None, "TOYS"),
        ("BLANK", None, ""),
    ]
    df = create_small_df(spark, DESCRIPTIONS_SCHEMA, [*rows, ("SILENT", "shops", None)])
    result = sorted_rows(descriptions.classify_sectors(df))
    predicted = {ticker: prediction for ticker, _, prediction, _ in result}
    assert (predicted["ODD"], predicted["NEW"], len(predicted)) == (
        "mining",
        "shops",
        len(rows),
    )
    assert predicted["BLANK"] is not None
    assert sorted_rows(descriptions.classify_sectors(df.repartition(7))) == result
    single_row_result = descriptions.classify_sectors(
        create_small_df(spark, DESCRIPTIONS_SCHEMA, rows[:1])
    )
    assert_rows_equal(single_row_result, [("M0", "mining", None, 0)])


def test_two_labelled_companies_are_classified_despite_fold_hash_collision(spark):
    colliding = (
        spark.range(50)
        .selectExpr("string(id) AS ticker")
        .where("pmod(hash(ticker), 5) = 3")
        .take(2)
    )
    df = create_small_df(
        spark,
        DESCRIPTIONS_SCHEMA,
        [(ticker, "shops", "sells toys") for (ticker,) in colliding],
    )
    assert_rows_equal(
        descriptions.classify_sectors(df).select("predicted_sector"), [("shops",)] * 2
    )


def test_large_vocabulary_is_scored_in_tasks_of_bounded_size(
    spark, configure, monkeypatch, capsys
):
    shared_words = " ".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    keywords = {"mining": "zinc ore", "shops": "toys", "banks": "loans"}
    rows = [
        (f"{sector}{n}", sector, f"{shared_words} {words}")
        for sector, words in keywords.items()
        for n in range(20)
    ]
    df = create_small_df(spark, DESCRIPTIONS_SCHEMA, rows)
    expected = sorted_rows(descriptions.classify_sectors(df))
    assert all(sector == prediction for _, sector, prediction, _ in expected)

    configure(BROADCAST_BYTES_KEY, 5000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(
        descriptions,
        "SCORES_PER_TASK",
        len(rows) * len(keywords) / num_tasks,
        raising=False,
    )
    result = descriptions.classify_sectors(df)
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search(r"Exchange hashpartitioning\(ticker.*\n.*partial_sum", plan)
    assert result.rdd.getNumPartitions() >= num_tasks
    assert_rows_equal(result, expected)


def test_discovers_cross_sector_themes_despite_dominant_sector_terms(spark):
    true_themes = [
        "solar panels wind",
        "robots sensors vision",
        "organic vegan",
        "rare hydrogen",
    ]
    sector_terms = [
        "ore pits mines smelting copper",
        "loans deposits cards banks",
        "ships ports cargo cranes",
    ]
    rows = [
        (f"{n}-{i}", f"S{i % 3}", f"The firm sells {sector_terms[i % 3]} and {theme}")
        for n, theme in enumerate(true_themes)
        for i in range(3 if "rare" in theme else 300)
    ]
    df = create_small_df(
        spark,
        DESCRIPTIONS_SCHEMA,
        [*rows, ("none-0", "S0", ""), ("silent-0", "S0", None)],
    )
    name = F.when(F.col("ticker").rlike("[0-2]$"), "Made Up Holdings")
    activity_with_name = F.concat(F.coalesce(name, F.lit("")), F.lit(" "), "activity")
    df = df.withColumns({"name": name, "activity": activity_with_name})
    themes = discover_themes(df, 4)
    result = themes.toPandas().assign(
        planted=lambda pdf: pdf.ticker.str.split("-").str[0]
    )
    labels = result.groupby("planted").theme.agg(
        lambda labels: {frozenset(x.split(", ")) for x in labels}
    )
    assert labels.tolist() == [
        {frozenset(words)} for words in (*map(str.split, true_themes), ["(no theme)"])
    ]
    assert len(result) == len(rows) + 1
    assert sorted_rows(discover_themes(df.repartition(7), 4)) == sorted_rows(themes)


def test_theme_screen_ranks_within_themes(spark, medium_dir):
    themes = queries.activity_themes(spark, medium_dir).toPandas()
    companies = stated(medium_dir, "valued_companies").merge(
        themes[["ticker", "theme"]]
    )
    ranks = companies.groupby("theme")[["earnings_yield", "roce_pct"]].rank(
        ascending=False
    )
    companies["theme_rank"] = (
        (ranks.earnings_yield + ranks.roce_pct).groupby(companies.theme).rank()
    )
    ranked = (
        companies[["theme_rank", "ticker", "theme"]]
        .dropna()
        .sort_values(["theme_rank", "ticker"])
    )
    result = queries.theme_screen(spark, medium_dir).select(*ranked.columns)
    assert_rows_equal(result, ranked.groupby("theme").head(5).itertuples(index=False))


def test_imputed_screen_ranks_by_imputed_roce(spark, any_dir):
    imputed = queries.roce_imputation(spark, any_dir).toPandas()[
        ["ticker", "filled_pct", "imputed"]
    ]
    companies = stated(any_dir, "valued_companies").merge(imputed)
    ranks = companies[["earnings_yield", "filled_pct"]].rank(ascending=False)
    companies["first_stage_rank"] = (ranks.earnings_yield + ranks.filled_pct).rank()
    ranked = companies[["first_stage_rank", "ticker", "imputed"]].sort_values(
        ["first_stage_rank", "ticker"]
    )
    result = queries.imputed_roce_screen(spark, any_dir).select(*ranked.columns)
    assert_rows_equal(result, ranked.head(30).itertuples(index=False))


def test_roce_imputation_beats_median_baseline_without_label_leakage(
    spark, medium_dir, run
):
    result = queries.roce_imputation(spark, medium_dir).toPandas().set_index("ticker")
    baseline_error = (result.roce_pct - result.roce_pct.median()).abs().median()
    assert (result.roce_pct - result.estimate_pct).abs().median() < baseline_error / 4
    assert np.isfinite(result.estimate_pct).all()
    assert result.filled_pct.equals(result.roce_pct.fillna(result.estimate_pct))

    ticker = result.roce_pct.idxmax()
    matches_ticker = F.col("ticker") == ticker
    companies = company_figures(run.history, run.statements)
    perturbed = companies.withColumn(
        "roce_pct", F.when(matches_ticker, -150.0).otherwise(F.col("roce_pct"))
    )
    estimate = (
        valuation.impute_roce(perturbed).where(matches_ticker).first().estimate_pct
    )
    assert estimate == pytest.approx(result.estimate_pct[ticker])


def test_null_small_or_rank_deficient_sectors_fall_back_to_market_fit(spark):
    roce_by_sector = {
        "own": lambda n: n % 3,
        None: lambda n: n % 3,
        "constant": lambda n: 0.1,
        "collinear": lambda n: 3 * np.log(n) + 1,
    }
    rows = [
        (sector, n, 9 * n + n % 2, roce(n))
        for sector, roce in roce_by_sector.items()
        for n in range(1, 11)
    ]
    rows += [("nine", n, n, n % 3) for n in range(1, 10)]
    schema = "sector string, operating_profit double, enterprise_value double, roce_pct double"
    result = valuation.estimate_fair_values(
        create_small_df(spark, schema, rows).withColumn("ticker", F.lit("T"))
    )
    market_fallbacks = [
        (sector, "market") for sector in (None, "constant", "collinear", "nine")
    ]
    assert_rows_equal(
        result.select("sector", "fit_scope").distinct(),
        [("own", "sector"), *market_fallbacks],
    )
    assert_rows_equal(
        result.where("sector = 'own'").agg(F.sum(F.ln("value_ratio"))), [(0,)]
    )


def test_predicted_returns_correlate_with_held_out_returns(spark, medium_dir):
    result = queries.forward_return_model(spark, medium_dir).toPandas()
    replay = stated(medium_dir, "monthly_screen_replay")
    holdout = replay[replay.month_start.rank(method="dense", ascending=False) <= 7]
    assert len(result) == holdout.first_stage_rank.count()
    assert np.isfinite(result.predicted_return).all()
    monthly_correlations = [
        month.forward_return.rank().corr(month.predicted_return.rank())
        for _, month in result.dropna().groupby("month_start")
    ]
    assert np.mean(monthly_correlations) > 0.05


def test_predicted_returns_have_no_lookahead_bias(run):
    first_test_month = date(2024, 8, 1)

    def predict_first_test_month(history, test_months):
        scores = compute_monthly_scores(history, run.statements)
        predictions = valuation.predict_returns(
            scores, compute_forward_returns(history), test_months
        )
        return predictions.where(F.col("month_start") == first_test_month).drop(
            "forward_return"
        )

    as_of_history = run.history.where(
        F.to_date("snapshot_ts") <= F.last_day(F.lit(first_test_month))
    )
    expected = sorted_rows(predict_first_test_month(as_of_history, 1))
    assert expected
    assert_rows_equal(predict_first_test_month(run.history, 7), expected)


def test_nearest_peers_match_brute_force_search(spark, any_dir):
    metrics = list(structure.PEER_METRICS)
    companies = stated(any_dir, "latest_snapshot").dropna(subset=["sector", *metrics])
    ranks = companies.set_index(["sector", "ticker"])[metrics].rank()
    expected = []
    for (sector, ticker), point in ranks.iterrows():
        squared_distances = ((ranks.loc[sector].drop(ticker) - point) ** 2).sum(axis=1)
        nearest = sorted(zip(squared_distances, squared_distances.index, strict=True))[
            :5
        ]
        for position, (squared_distance, peer) in enumerate(nearest, 1):
            expected.append(
                (ticker, position, sector, peer, squared_distance**0.5 / len(ranks))
            )
    assert_rows_equal(queries.nearest_peers(spark, any_dir), expected)


def test_style_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_dir, run
):
    clusters = queries.company_style_clusters(spark, medium_dir)
    result = clusters.toPandas()
    points = result[list(structure.STYLE_AXES)]
    centroids = points.groupby(result.cluster_id).transform("mean")
    assert set(result.cluster_id) == set(range(8))
    assert np.allclose(
        result.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-12
    )
    assert (result.distance**2).sum() < 0.35 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    repartitioned = company_figures(run.history, run.statements).repartition(5)
    assert_rows_equal(
        structure.assign_style_clusters(repartitioned), sorted_rows(clusters)
    )


def test_principal_components_reconstruct_correlation_matrix(spark, any_dir, run):
    ratios = list(structure.FACTOR_RATIOS)
    result = queries.ratio_principal_components(spark, any_dir).toPandas()
    eigenvectors = result.pivot(
        index="metric", columns="component", values="loading"
    ).loc[ratios]
    eigenvalues = result.groupby("component").eigenvalue.first()
    expected = stated(any_dir, "latest_snapshot")[ratios].dropna().rank().corr()
    assert np.allclose((eigenvectors * eigenvalues) @ eigenvectors.T, expected)
    assert eigenvalues.is_monotonic_decreasing
    assert (eigenvectors.max() > -eigenvectors.min()).all()
    constant_ratio_df = latest_snapshots(run.history).withColumn("pe_ratio", F.lit(1.0))
    assert structure.compute_principal_components(constant_ratio_df).isEmpty()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    by_sector = stated(any_dir, "clean_history").groupby("sector")
    result = approx_ratio_quantiles(spark, any_dir).collect()
    assert len(result) == by_sector.ngroups * 4 * 7
    for sector, metric, pct, count, estimate in result:
        values = by_sector.get_group(sector)[metric].dropna()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = count / 500 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_coverage_is_close_to_exact_distinct_counts(spark, any_dir):
    history = stated(any_dir, "clean_history")
    months = history.snapshot_ts.dt.to_period("M").dt.start_time.dt.date
    for (
        sector,
        month,
        row_count,
        monthly_count,
        cumulative_count,
    ) in approx_ticker_coverage(spark, any_dir).collect():
        monthly_tickers = history.ticker[(history.sector == sector) & (months == month)]
        cumulative_tickers = history.ticker[
            (history.sector == sector) & (months <= month)
        ]
        assert row_count == len(monthly_tickers)
        assert monthly_count == pytest.approx(monthly_tickers.nunique(), rel=0.03)
        assert cumulative_count == pytest.approx(cumulative_tickers.nunique(), rel=0.03)


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (queries.sector_from_activity, "confidence"),
        (queries.roce_imputation, "estimate_pct"),
        (queries.forward_return_model, "predicted_return"),
        (queries.company_style_clusters, "distance"),
    ],
)
def test_models_return_finite_results_on_messy_data(spark, messy_dir, model, column):
    results = model(spark, messy_dir).toPandas()[column]
    assert len(results) > 30
    assert np.isfinite(results).all()
