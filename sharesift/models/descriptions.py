"""Predict a company's sector from its business description."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.text import words
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize, materialize_and_measure
from sharesift.operators.regression import FOLDS, assign_folds

# Minimum document frequency of a word in the training descriptions. This filters out proper names.
MIN_DESCRIPTIONS_PER_WORD = 3
# Each sector's word counts are smoothed by adding this fraction of the overall training word counts.
SMOOTHING_SHARE = 0.1
# Word weights are summed in fixed point, so that predictions do not depend on summation order.
FIXED_POINT_SCALE = 1_000_000
# Approximate maximum number of (company, sector) pairs scored per task.
SCORES_PER_TASK = 250_000


def classify_sectors(snapshots: DataFrame) -> DataFrame:
    """Return the naive Bayes sector prediction and its probability for each company with a description.

    Companies with a known sector get out-of-fold predictions. The models are stored as count tables,
    so a single aggregation trains all of them and none has to fit on one machine.
    """
    distinct_words = F.array_distinct(words(F.col("activity")))
    tokenized = snapshots.dropna(subset="activity").withColumn("words", distinct_words)
    descriptions = assign_folds(
        tokenized.select("ticker", "sector", "words"), "ticker", "sector"
    )
    tokens = descriptions.select("sector", "fold", F.explode("words").alias("word"))
    word_counts = materialize(
        _held_out_counts(tokens, "word")
        .withColumn(
            "word_total", F.sum("count").over(Window.partitionBy("fold", "word"))
        )
        .where(F.col("word_total") >= MIN_DESCRIPTIONS_PER_WORD)
    )
    sector_word_totals = word_counts.groupBy("fold", "guess").agg(
        F.sum("count").alias("sector_words")
    )
    sector_stats, metrics = materialize_and_measure(
        _held_out_counts(descriptions)
        .withColumnRenamed("count", "companies")
        .join(sector_word_totals, ["fold", "guess"], "left")
        .fillna({"sector_words": 0})
        .withColumn("all_words", F.sum("sector_words").over(Window.partitionBy("fold")))
        .withColumn(
            "guess_id", F.row_number().over(Window.partitionBy("fold").orderBy("guess"))
        ),
        guesses=F.max("guess_id"),
    )
    weight = (
        FIXED_POINT_SCALE
        * F.log1p(F.col("count") / F.col("word_total") / SMOOTHING_SHARE)
    ).cast("int")
    weights = (
        lookup_join(word_counts, sector_stats, ["fold", "guess"])
        .groupBy("fold", "word")
        .agg(_collect_by_guess_id(weight).alias("weights"))
    )
    num_scores = descriptions.count() * (metrics["guesses"] or 1)
    num_tasks = max(
        math.ceil(num_scores / SCORES_PER_TASK),
        snapshots.sparkSession.sparkContext.defaultParallelism,
    )
    by_ticker = descriptions.repartition(num_tasks, "ticker")
    joined = by_ticker.drop("words").join(
        _sum_word_evidence(by_ticker, weights, num_tasks).hint("merge"),
        "ticker",
        "left",
    )

    ticker_window = Window.partitionBy("ticker")
    evidence = F.coalesce(F.try_element_at("evidence", "guess_id"), F.lit(0))
    sector_share = F.col("sector_words") / F.greatest("all_words", F.lit(1))
    log_normalizer = F.coalesce("known_words", F.lit(0)) * F.log1p(
        sector_share / SMOOTHING_SHARE
    )
    return (
        lookup_join(joined, sector_stats, ["fold"], "left")
        .withColumn(
            "score", F.ln("companies") + evidence / FIXED_POINT_SCALE - log_normalizer
        )
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(ticker_window)))
        .groupBy("ticker", "sector")
        .agg(
            F.max(F.struct("score", "guess")).guess.alias("predicted_sector"),
            F.coalesce(F.round(1 / F.sum("odds"), 9), F.lit(0.0)).alias("confidence"),
        )
    )


def accuracy_by_sector(predictions: DataFrame) -> DataFrame:
    """Return the company count and the accuracy of ``classify_sectors`` for each sector."""
    is_correct = F.col("sector").eqNullSafe(F.col("predicted_sector")).cast("int")
    return (
        predictions.dropna(subset="sector")
        .groupBy("sector")
        .agg(F.count("*").alias("companies"), F.avg(is_correct).alias("accuracy"))
    )


def _sum_word_evidence(
    descriptions: DataFrame, weights: DataFrame, num_tasks: int
) -> DataFrame:
    """Return each ticker's ``known_words`` count and summed word weights (``evidence``) per candidate sector.

    Rows are repartitioned by ticker before aggregating. Otherwise, after the join on word, every task would hold
    partial sums for nearly all companies. Spark skips this shuffle if the rows are still partitioned by ticker.
    """
    tokens = descriptions.select("ticker", "fold", F.explode("words").alias("word"))
    return (
        lookup_join(tokens, weights, ["fold", "word"])
        .repartition(num_tasks, "ticker")
        .select("ticker", F.posexplode("weights").alias("entry", "guess_id", "weight"))
        .groupBy("ticker", "guess_id")
        .agg(
            F.sum("weight").alias("evidence"),
            F.count_if(F.col("entry") == 0).alias("words"),
        )
        .groupBy("ticker")
        .agg(
            _collect_by_guess_id(F.col("evidence")).alias("evidence"),
            F.sum("words").alias("known_words"),
        )
    )


def _collect_by_guess_id(value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("guess_id", value)))


def _held_out_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """For each ``fold``, count the rows in all other folds, grouped by ``keys`` and sector (``guess``)."""
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != fold) for fold in range(FOLDS + 1))
    )
    return (
        rows.dropna(subset="sector")
        .groupBy(*keys, F.col("sector").alias("guess"))
        .agg(out_of_fold_counts.alias("outside"))
        .select(*keys, "guess", F.posexplode("outside").alias("fold", "count"))
        .where(F.col("count") > 0)
    )
