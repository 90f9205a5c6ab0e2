"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary, so an insult has the same weight in a long text as in a short one. Hashes keep
all 64 bits: with thousands of features per text, a narrower hash would often make a harmless word
pair collide with an insult. The model stays small because nearly all weights are exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.llm.ftrl import Ftrl
from sharesift.llm.hashing import KeyTable, run_offsets, number_occurrences
from sharesift.llm.tasks import (
    to_list_array,
    decode_texts,
    draw_rows,
    map_arrow_batches,
    map_texts,
    checkpoint_rows,
    rebatch_texts,
    make_text_udf,
)
from sharesift.llm.words import TokenizedTexts
from sharesift.operators.selection import first_per_key

# Unigrams, bigrams, and skip-grams with a gap of one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes let the model generalize to inflections not seen in training.
STEM_LENGTHS = (4, 5)
THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    Training uses the full texts of at most ``max_examples`` labelled documents, sampled by a hash of
    their ids. The candidates are the ``max_features`` most frequent features that occur in at least
    ``min_examples`` toxic documents. A candidate is selected if its G statistic against the label reaches
    ``min_evidence``; weights on thousands of uninformative words would add up to noise in a long text.
    """

    max_examples: int = 40_000
    max_features: int = 2**21
    min_examples: int = 3
    min_evidence: float = 15.0
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their nonzero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null, empty or wordless texts use only the bias."""
        table = KeyTable(self.features)

        def predict_proba(texts: list[str]) -> np.ndarray:
            text_indices, slots = _lookup_feature_slots(table, texts)
            logits = self.bias + np.bincount(
                text_indices, self.weights[slots], len(texts)
            )
            return (1 + np.tanh(logits / 2)) / 2

        return make_text_udf(predict_proba, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> ToxicityModel:
    """Fit a model on the documents (doc_id, text) that have ``labels`` (doc_id, toxic).

    Null ids and labels are skipped. Ids are deduplicated, and an id is toxic if any of its labels is.
    Without toxic examples, the model scores everything 0. Other columns are ignored.
    """
    config = config or TrainingConfig()
    examples = _sample_examples(docs, labels, config.max_examples)
    num_examples, num_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    if not num_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)

    toxic_counts = map_texts(
        examples.where(F.col("label") == 1), _count_features, "feature bigint, n bigint"
    )
    candidates = _collect_key_table(
        toxic_counts.groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= config.min_examples)
        .orderBy(F.desc("n"), "feature")
        .limit(config.max_features)
    )
    counts = (
        map_arrow_batches(
            examples,
            partial(_count_by_label, candidates),
            "feature bigint, clean bigint, toxic bigint",
        )
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    selected_features = _collect_key_table(
        counts.where(
            _g_statistic(num_examples - num_toxic, num_toxic) >= config.min_evidence
        )
    )

    encoded = map_texts(
        examples,
        partial(_encode_examples, selected_features),
        "lot bigint, label int, slots array<bigint>",
    )
    *weights, bias = config.learner.fit(
        checkpoint_rows(encoded), num_examples, len(selected_features.keys) + 1
    )
    nonzero_slots = np.flatnonzero(weights)
    return ToxicityModel(
        selected_features.keys[nonzero_slots],
        np.array(weights)[nonzero_slots],
        float(bias),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) per row, regardless of id."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score below ``threshold``, keeping all columns. Needs no shuffle."""
    return docs.where(model.score("text") < threshold)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    non_null_labels = labels.where(F.col("toxic").isNotNull())
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    )
    labelled = checkpoint_rows(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled = draw_rows(labelled, "doc_id", limit).withColumn(
        "lot", F.xxhash64("doc_id")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return checkpoint_rows(
        first_per_key(texts, ["lot"], ["text"]).select("lot", "label", "text")
    )


def _g_statistic(total_clean: int, total_toxic: int) -> Column:
    """Return the G statistic for a test of independence between a feature and the label."""

    def deviance(clean: Column, toxic: Column) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / (clean + toxic))).otherwise(0)
            for n in (clean, toxic)
        )
        return -2 * sum(terms)

    clean, toxic = F.col("clean"), F.col("toxic")
    null_deviance = deviance(F.lit(total_clean), F.lit(total_toxic))
    return (
        null_deviance
        - deviance(clean, toxic)
        - deviance(total_clean - clean, total_toxic - toxic)
    )


def _collect_key_table(df: DataFrame) -> KeyTable:
    return KeyTable(
        np.sort(df.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    )


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    words = TokenizedTexts.of(texts, STEM_LENGTHS)
    ngram_starts, hashes = zip(*map(words.grams, NGRAM_OFFSETS), strict=True)
    text_indices = [
        *(words.text_of[starts] for starts in ngram_starts),
        *(words.text_of for _ in words.stems),
    ]
    return np.concatenate(text_indices), np.concatenate([*hashes, *words.stems])


def _lookup_feature_slots(
    table: KeyTable, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, table slot) pairs, sorted by text index."""
    text_indices, hashes = _extract_features(texts)
    matches, slots = table.find(hashes)
    pairs = np.sort(text_indices[matches] << 32 | slots)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(batch: pa.RecordBatch) -> tuple:
    text_indices, hashes = _extract_features(decode_texts(batch["text"]))
    return np.unique(
        hashes[number_occurrences(hashes, text_indices) == 0].view(np.int64),
        return_counts=True,
    )


def _count_by_label(
    table: KeyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    counts = np.zeros((len(table.keys), 2), np.int64)
    for batch in rebatch_texts(batches):
        text_indices, slots = _lookup_feature_slots(table, decode_texts(batch["text"]))
        np.add.at(
            counts.ravel(), 2 * slots + batch["label"].to_numpy()[text_indices], 1
        )
    seen = counts.any(axis=1)
    yield table.keys[seen].view(np.int64), counts[seen, 0], counts[seen, 1]


def _encode_examples(table: KeyTable, batch: pa.RecordBatch) -> tuple:
    """Encode each example as its feature slots followed by the bias slot, one past the end of the table."""
    text_indices, slots = _lookup_feature_slots(table, decode_texts(batch["text"]))
    sizes = np.bincount(text_indices, minlength=len(batch))
    with_bias = np.insert(slots, run_offsets(sizes)[1:], len(table.keys))
    return batch["lot"], batch["label"], to_list_array(with_bias, sizes + 1)
