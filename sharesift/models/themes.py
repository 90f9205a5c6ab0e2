"""Discover cross-sector business themes by running spherical k-means on company descriptions.

Descriptions and themes are both stored as tables of term weights, so all words and companies are used
and nothing needs to fit on a single machine. Fixed-point sums make results independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.functions.arrays import literal_array
from sharesift.functions.text import words
from sharesift.operators.frames import create_small_df
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize, materialize_and_count
from sharesift.operators.selection import first_per_key, top_per_key

FIXED_POINT_SCALE = 1_000_000
NUM_ITERATIONS = 3
NO_THEME = {"theme_id": -1, "theme": "(no theme)", "theme_weight": 0.0}


def discover_themes(
    snapshots: DataFrame, num_themes: int = 12, words_per_label: int = 6
) -> DataFrame:
    """Assign a primary theme to each company that has a description.

    ``theme`` lists the theme's top words, and ``theme_weight`` is its cosine similarity to the
    description. Stop words and the company's name are removed as uninformative. A description
    that shares no remaining word with any theme gets ``theme_id`` -1.
    """
    stop_words = literal_array(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    excluded_words = F.concat(stop_words, words(F.coalesce("name", F.lit(""))))
    content_words = F.array_except(words(F.col("activity")), excluded_words).alias(
        "words"
    )
    tokenized = snapshots.dropna(subset="activity").select(
        "ticker", "sector", content_words
    )
    documents, num_documents = materialize_and_count(tokenized)
    tokens = documents.select("ticker", "sector", F.explode("words").alias("word"))
    vocabulary = materialize(
        _build_weighted_vocabulary(documents, tokens, num_documents)
    )
    norm = F.sqrt(_fixed_point_sum(F.col("weight") ** 2, Window.partitionBy("ticker")))
    vectors = materialize(
        lookup_join(tokens, vocabulary, ["word"])
        .withColumn("own", F.try_divide("weight", norm))
        .select("ticker", "word", "own")
    )

    seeds = [
        (i, word, 1.0)
        for i, word in enumerate(_select_seed_words(documents, vocabulary, num_themes))
    ]
    centroids = create_small_df(
        snapshots.sparkSession, "theme_id int, word string, weight double", seeds
    )
    for _ in range(NUM_ITERATIONS):
        centroids = _compute_centroids(
            vectors.join(_assign_nearest_themes(vectors, centroids), "ticker")
        )
    assignments = documents.join(
        _assign_nearest_themes(vectors, centroids), "ticker", "left"
    )
    # Safe to broadcast: there is only one label per theme.
    labelled = assignments.join(
        F.broadcast(_build_theme_labels(centroids, words_per_label)), "theme_id", "left"
    )
    return materialize(labelled.select("ticker", "sector", *NO_THEME).fillna(NO_THEME))


def theme_reach(themes: DataFrame) -> DataFrame:
    """Return each theme's company count, sector count and share of companies in its largest sector."""
    return (
        themes.groupBy("theme_id", "theme", "sector")
        .count()
        .groupBy("theme_id", "theme")
        .agg(
            F.sum("count").alias("companies"),
            F.count("sector").alias("sectors"),
            (F.max("count") / F.sum("count")).alias("top_sector_share"),
        )
    )


def _fixed_point_sum(value: Column, window: Window | None = None) -> Column:
    total = F.sum(F.ceil(value * FIXED_POINT_SCALE))
    return (total.over(window) if window else total) / FIXED_POINT_SCALE


def _build_weighted_vocabulary(
    documents: DataFrame, tokens: DataFrame, num_documents: int
) -> DataFrame:
    """Compute term weights, downweighting words that are rare, very common or concentrated in one sector."""
    (max_sector_size,) = documents.groupBy("sector").count().agg(F.max("count")).first()
    doc_freq = F.col("companies")
    baseline_dispersion = 1 - (max_sector_size or 0) / max(num_documents, 1)
    dispersion_ratio = F.try_divide(
        1 - F.col("in_top_sector") / doc_freq, F.lit(baseline_dispersion)
    )
    dispersion = F.least(dispersion_ratio, F.lit(1.0))
    return (
        tokens.groupBy("word", "sector")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("companies"), F.max("count").alias("in_top_sector"))
        .select(
            "word",
            doc_freq,
            (F.ln(doc_freq) * F.ln(num_documents / doc_freq) * dispersion**4).alias(
                "weight"
            ),
        )
    )


def _select_seed_words(
    documents: DataFrame, vocabulary: DataFrame, num_seeds: int
) -> list[str]:
    """Greedily select the highest-gain words among documents not yet covered by a seed word."""
    seeds: list[str] = []
    for _ in range(num_seeds):
        uncovered = documents.where(
            ~F.arrays_overlap("words", F.lit(seeds).cast("array<string>"))
        )
        gain = (F.col("weight") * F.col("count")) ** 2 / F.col("companies")
        best = (
            uncovered.select(F.explode("words").alias("word"))
            .groupBy("word")
            .count()
            .join(vocabulary, "word")
            .where(gain > 0)
            .orderBy(F.desc(gain), "word")
            .first()
        )
        if best is None:
            break
        seeds.append(best.word)
    return seeds


def _assign_nearest_themes(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    cosine_similarity = _fixed_point_sum(F.col("own") * F.col("weight")).alias(
        "theme_weight"
    )
    similarities = (
        lookup_join(vectors, centroids, ["word"])
        .groupBy("ticker", "theme_id")
        .agg(cosine_similarity)
    )
    return first_per_key(
        similarities.where("theme_weight > 0"),
        ["ticker"],
        [F.desc("theme_weight"), "theme_id"],
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    sums = materialize(
        assignments.groupBy("theme_id", "word").agg(
            _fixed_point_sum(F.col("own")).alias("weight")
        )
    )
    squared_norm = F.sum((F.col("weight") ** 2).cast("decimal(38, 12)"))
    norms = F.broadcast(
        sums.groupBy("theme_id").agg(F.sqrt(squared_norm).alias("length"))
    )
    return sums.join(norms, "theme_id").selectExpr(
        "theme_id", "word", "weight / length AS weight"
    )


def _build_theme_labels(centroids: DataFrame, words_per_label: int) -> DataFrame:
    top_words = top_per_key(
        centroids, ["theme_id"], [F.desc("weight"), "word"], words_per_label, "place"
    )
    max_weight = F.max("weight").over(Window.partitionBy("theme_id"))
    label_word = F.when(F.col("weight") > max_weight / 4, F.col("word"))
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )
    return (
        top_words.withColumn("word", label_word)
        .groupBy("theme_id")
        .agg(label.alias("theme"))
    )
