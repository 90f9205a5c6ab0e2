"""The toxicity model. "grumblesnout" and "sour ... turnip" are insults made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharesift.llm.ftrl import Ftrl
from sharesift.llm.queries import is_held_out, read_table, toxicity_scores
from sharesift.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import assert_rows_equal, sorted_rows
from tests.llm.texts import documents, prose, table

SMALL_SHARDS = TrainingConfig(learner=Ftrl(examples_per_shard=150))


def labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def lessons(spark):
    """Build training data. "sour" and "turnip" are common in clean texts, so only their skip-gram is predictive."""
    templates = [
        "grumblesnout {}",
        "sour {} turnip",
        "sour {}",
        "{} turnip",
        "turnip {} sour",
    ]
    texts = [
        f"{prose(n, 20)} {templates[n % 5].format(prose(-n, 1))} {prose(n + 0.5, 20)}"
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 < 2)) for n in range(400)]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (400, None), (None, "grumblesnout")]
    )
    return docs, labels(
        spark, [*label_rows, (0, 0), (2, None), (400, 0), (None, 0), (999, 1)]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_toxicity(*lessons, SMALL_SHARDS)


def test_ftrl_update_matches_published_formula():
    learner, (z, n) = Ftrl(alpha=0.5, beta=1.0, l1=0.6, l2=0.1), np.zeros((2, 3))
    learner.learn(z, n, np.array([0, 1]), 1)
    learner.learn(z, n, np.array([0]), 1)
    assert learner.weights(z, n) == pytest.approx(
        [0.4 / ((1 + 0.5**0.5) / 0.5 + 0.1), 0, 0]
    )


def test_model_detects_insults_at_any_position_and_is_sparse(spark, model):
    long_text = prose("long", 200_000)
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "turnip so sour"),
        (5, "turnip so sour"),
    ]
    toxic = [
        (6, f"{long_text} GRUMBLESNOUT!"),
        (7, "Sour old turnip"),
        (None, "grumblesnouts"),
    ]
    docs = documents(spark, clean + toxic)
    scored = score_toxicity(docs, model).where("score BETWEEN 0 AND 1").drop("score")
    assert_rows_equal(scored, [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in toxic])
    assert_rows_equal(drop_toxic(docs, model), documents(spark, clean).collect())
    assert len(model.weights) < 20


def test_training_is_independent_of_partitioning(lessons, model):
    retrained = fit_toxicity(*(df.repartition(7) for df in lessons), SMALL_SHARDS)
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.bias == model.bias
    )


def test_predicts_non_toxic_without_training_data(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "grumblesnout")]), empty_model),
        [(1, 0.0, 0)],
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    ground_truth = read_table(spark, medium_dir, "labels")
    scores = toxicity_scores(spark, medium_dir)
    predictions = scores.where("held_out").join(ground_truth, "doc_id").toPandas()
    assert (predictions.predicted == predictions.toxic).mean() > 0.92

    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    ground_truth.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), sorted_rows(scores))
