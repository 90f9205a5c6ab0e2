"""Weighted source mixing by systematic sampling.

Every document in a source has the same expected number of copies, such as 1.4. A cumulative sum of
these is shifted by one random offset per source, and a document is sampled once for each integer its
interval crosses. The sum is ordered from short documents to long ones, so all lengths are sampled at
the same rate and a source deviates from its target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.llm.tasks import checkpoint_rows
from sharesift.operators.joins import null_safe_join
from sharesift.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so results do not depend on partitioning.
COPIES_TYPE = "decimal(18, 12)"
SIZE_CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_source_targets(
    sources_df: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` word count for each source, based on its ``source_size`` and ``weight``.

    A fraction ``share`` of the total word count is allocated by weight. Each source is capped at
    ``max_repeats`` times its size, and any excess is redistributed among the others.
    """
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_words * share - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row of ``docs``.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source. Positive weights are summed
    per source, and a source without one is not sampled. Null or empty texts have size 0 and are sampled
    at their source's rate. Duplicate rows count separately, and ties are broken by id and text, so the
    result is deterministic. Other columns are ignored. Empty input produces empty output.
    """
    sampled_df = _sample_documents(
        docs, F.struct("doc_id", "source"), weights, share, max_repeats, seed
    )
    return sampled_df.select("row.*", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each full row of ``docs`` by its ``copies`` from ``plan_mix``."""
    sampled_df = _sample_documents(
        docs, F.struct("*"), weights, share, max_repeats, seed
    )
    return sampled_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _sample_documents(
    docs: DataFrame,
    row_struct: Column,
    weights: DataFrame,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Assign copy counts using a cumulative sum within each (source, size class, hash range) stratum.

    Each stratum's sum is offset by the total of the preceding strata in its source.
    """
    hash_range_width = 2**32 // max(get_shuffle_partitions(docs.sparkSession) // 3, 1)
    sized_df = docs.select(
        row_struct.alias("row"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot"),
    )
    stratum = F.struct(
        "source",
        F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING).alias(
            "size_class"
        ),
        F.floor(F.shiftright("lot", 32) / hash_range_width).alias("lots"),
    )
    stratified_df = sized_df.select("row", "size", "lot", stratum.alias("cell"))
    strata_df = checkpoint_rows(
        stratified_df.groupBy("cell")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
        .withColumn("source", F.col("cell.source"))
    )
    targets_df = compute_source_targets(
        _weighted_source_sizes(strata_df, weights), share, max_repeats
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**12)) / 10**12
    ).cast(COPIES_TYPE)
    stratum_copies = F.col("documents").cast("decimal(15, 0)") * expected_copies
    preceding_copies = (
        F.sum(stratum_copies)
        .over(Window.partitionBy("source").orderBy("cell"))
        .cast("decimal(32, 12)")
        - stratum_copies
    )
    offsets_df = null_safe_join(strata_df, targets_df, ["source"]).select(
        "cell",
        "source_size",
        "target",
        expected_copies.alias("expected"),
        (offset + preceding_copies).alias("start"),
    )
    stratum_window = (
        Window.partitionBy("cell")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_end = F.col("start") + F.sum("expected").over(stratum_window)
    copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return stratified_df.join(checkpoint_rows(offsets_df), "cell").withColumn(
        "copies", copies.cast("int")
    )


def _weighted_source_sizes(strata_df: DataFrame, weights: DataFrame) -> DataFrame:
    sizes_df = strata_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    weight = F.col("weight").cast("double")
    valid_weights_df = weights.where((weight > 0) & (weight < float("inf")))
    source_weights_df = valid_weights_df.groupBy("source").agg(
        F.sum(weight).alias("weight")
    )
    return checkpoint_rows(
        null_safe_join(sizes_df, source_weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
