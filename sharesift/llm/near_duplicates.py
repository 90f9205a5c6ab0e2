"""Near-duplicate document detection using DartMinHash signatures of count-weighted word shingles.

Exact duplicates are first collapsed into one item, identified by a 64-bit hash. A hash collision
occurs about once in six billion texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.llm.banding import SimilarityConfig, cluster_similar_items
from sharesift.llm.darts import dart_signatures, weight_regions
from sharesift.llm.tasks import (
    to_list_array,
    checkpoint_for_join,
    decode_texts,
    map_texts,
    checkpoint_rows,
    hide_partitioning,
)
from sharesift.llm.words import TokenizedTexts
from sharesift.operators.selection import first_per_key

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig()


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``is_duplicate`` for each row.

    Documents are linked if the weighted Jaccard similarity of their shingles meets the threshold, and
    each connected component is a cluster. A text shorter than a shingle counts as one shingle. Texts
    without words are linked only if identical, with null treated as empty. Duplicate rows and rows with
    a null id each get an output row. Other columns are ignored. Empty input produces empty output.
    """
    sketches_df, items_df = _cluster_documents(docs, similarity)
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return (
        sketches_df.select("item", "doc_id")
        .join(items_df, "item")
        .select(
            "doc_id",
            F.col("first.doc_id").alias("class_id"),
            is_duplicate.alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``near_duplicate_classes`` cluster."""
    _, items_df = _cluster_documents(docs, similarity)
    is_canonical = F.col("item") == F.col("first.item")
    duplicate_items_df = checkpoint_for_join(
        items_df.where(~is_canonical | (F.col("copies") > 1)).select(
            "item", is_canonical.alias("stays")
        )
    )
    hashed_df = docs.select(_text_hash(), "doc_id", F.struct("*").alias("row"))
    canonical_copies_df = hashed_df.join(duplicate_items_df.where("stays"), "item")
    deduplicated_df = first_per_key(
        canonical_copies_df, ["item"], [F.asc_nulls_last("doc_id")]
    )
    return (
        hashed_df.join(duplicate_items_df, "item", "left_anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("item")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches, and each distinct text's ``copies`` and canonical document (``first``)."""
    texts_df = docs.select(F.col("doc_id").cast("bigint"), _text_hash(), "text")
    schema = "doc_id bigint, item bigint, size bigint, buckets array<bigint>"
    sketches_df = checkpoint_rows(
        map_texts(texts_df, partial(_sketch_documents, similarity), schema)
    )
    by_text = sketches_df.groupBy("item", "size", "buckets")
    distinct_df = checkpoint_rows(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    join_key = F.struct("item", "doc_id").alias("holder")

    def get_region_sets(items_df: DataFrame) -> DataFrame:
        keys_df = distinct_df.join(items_df, "item").select(join_key)
        matched_df = texts_df.select(join_key, "text").join(
            checkpoint_for_join(keys_df), "holder"
        )
        candidates_df = first_per_key(matched_df, ["holder"], ["holder"]).select(
            "holder.item", "text"
        )
        return map_texts(
            candidates_df,
            partial(_region_sets, similarity),
            "item bigint, elements array<bigint>",
        )

    clustered_df = cluster_similar_items(distinct_df, get_region_sets, similarity)
    canonical_doc = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "item")
    )
    canonical_df = hide_partitioning(
        clustered_df.groupBy("root").agg(canonical_doc.alias("first"))
    )
    return sketches_df, clustered_df.join(canonical_df, "root").select(
        "item", "copies", "first"
    )


def _shingle_regions(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = TokenizedTexts.of(decode_texts(batch["text"])).shingles(
        similarity.shingle_words
    )
    return weight_regions(shingles, sizes), sizes


def _sketch_documents(similarity: SimilarityConfig, batch: pa.RecordBatch) -> tuple:
    regions, sizes = _shingle_regions(similarity, batch)
    signatures = dart_signatures(regions, sizes, similarity.hashes)
    return batch["doc_id"], batch["item"], sizes, similarity.buckets(signatures)


def _region_sets(similarity: SimilarityConfig, batch: pa.RecordBatch) -> tuple:
    return batch["item"], to_list_array(*_shingle_regions(similarity, batch))
