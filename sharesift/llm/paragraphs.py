"""Cross-document passage deduplication using MinHash LSH banding of paragraphs.

Paragraphs that collide in a band are verified by exact Jaccard similarity, and each connected
component is retained in only one document. Paragraph-level matching misses passages pasted into the
middle of a paragraph; the ``pasted`` module detects those.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.llm.banding import SimilarityConfig, cluster_similar_items
from sharesift.llm.hashing import run_offsets, number_occurrences, odd_multipliers
from sharesift.llm.pasted import (
    ROW_KEY,
    WindowSelector,
    resolve_repeated_spans,
    find_repeat_boundaries,
)
from sharesift.llm.tasks import (
    to_list_array,
    checkpoint_for_join,
    decode_texts,
    map_texts,
    checkpoint_rows,
    hide_partitioning,
    text_version,
)
from sharesift.llm.words import TokenizedTexts
from sharesift.operators.selection import first_per_key

PARAGRAPH_SIMILARITY = SimilarityConfig(hashes=64, recall=0.999)
SKETCHES_SCHEMA = "doc_id bigint, version int, start int, end int, item bigint, size bigint, buckets array<bigint>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text`` and the ``removed`` spans (in code points) for each row.

    Each line is a paragraph. A paragraph of at least ``min_words`` words is removed if its near-duplicate
    cluster has a member in a document with a smaller id. Any other passage of that length is removed if
    it appears verbatim in such a document; matches over four fifths of that length may also be removed.
    Repeats within a single document are retained.

    Null and empty texts are unchanged. Rows sharing an id form one document, and rows with a null id
    are excluded from deduplication. Other columns are ignored. Empty input produces empty output.
    """
    versioned_df = docs.select(
        F.col("doc_id").cast("bigint"), text_version().alias("version"), "text"
    )
    valid_df = versioned_df.where(F.col("doc_id").isNotNull())
    windows = WindowSelector(min_words)
    paragraphs_df = _find_repeated_paragraphs(valid_df, min_words, similarity)
    removals_df = checkpoint_for_join(
        paragraphs_df.join(find_repeat_boundaries(valid_df, windows), ROW_KEY, "full")
    )
    schema = (
        "doc_id bigint, text string, removed array<struct<start: bigint, end: bigint>>"
    )
    return map_texts(
        versioned_df.join(removals_df, ROW_KEY, "left"),
        partial(_remove_spans, windows),
        schema,
    )


def _find_repeated_paragraphs(
    texts_df: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """For each affected text, return the spans of ``paragraphs`` duplicated in a document with a smaller id."""
    sketches_df = checkpoint_rows(
        map_texts(
            texts_df,
            partial(_sketch_paragraphs, min_words, similarity),
            SKETCHES_SCHEMA,
        )
    )
    distinct_df = checkpoint_rows(
        first_per_key(sketches_df, ["item"], [*ROW_KEY, "start"])
    )

    def get_shingle_sets(items_df: DataFrame) -> DataFrame:
        spans = F.collect_list(F.struct("item", "start", "end")).alias("wanted")
        spans_df = (
            distinct_df.drop("buckets")
            .join(items_df, "item")
            .groupBy(ROW_KEY)
            .agg(spans)
        )
        candidates_df = first_per_key(
            texts_df.join(checkpoint_for_join(spans_df), ROW_KEY), ROW_KEY, ["text"]
        )
        return map_texts(
            candidates_df,
            partial(_candidate_shingle_sets, similarity),
            "item bigint, elements array<bigint>",
        )

    clustered_df = cluster_similar_items(
        distinct_df.select("item", "size", "buckets", "doc_id"),
        get_shingle_sets,
        similarity,
    )
    canonical_df = hide_partitioning(
        clustered_df.groupBy("root").agg(F.min("doc_id").alias("keeper"))
    )
    return (
        sketches_df.join(
            clustered_df.join(canonical_df, "root").select("item", "keeper"), "item"
        )
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.array("start", "end")).alias("paragraphs"))
    )


def minhash_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes`` for each contiguous set. Sets must be non-empty."""
    starts = run_offsets(sizes)[:-1]
    return np.stack(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in odd_multipliers(num_hashes)
        ],
        axis=1,
    )


def _shingle_sets(
    tokenized: TokenizedTexts, shingle_words: int, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = tokenized.shingles(shingle_words)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    shingles = shingles[is_selected[text_indices]]
    text_indices = text_indices[is_selected[text_indices]]
    is_first = number_occurrences(shingles, text_indices) == 0
    return (
        shingles[is_first],
        np.bincount(text_indices[is_first], minlength=len(sizes))[is_selected],
    )


def _sketch_paragraphs(
    min_words: int, similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple:
    """Return one sketch per paragraph of at least ``min_words`` words.

    Spans include the trailing newline. ``item`` is the sum of the paragraph's distinct shingle hashes.
    """
    lines, locations = [], []
    for row_index, text in enumerate(decode_texts(batch["text"])):
        start = 0
        for line in text.split("\n"):
            end = min(start + len(line) + 1, len(text))
            if len(line) >= min_words:
                lines.append(line)
                locations.append((row_index, start, end))
            start = end
    tokenized = TokenizedTexts.of(lines)
    has_min_words = tokenized.counts >= min_words
    row_indices, starts, ends = (
        np.array(locations, np.int64).reshape(-1, 3)[has_min_words].T
    )
    elements, sizes = _shingle_sets(tokenized, similarity.shingle_words, has_min_words)
    item_ids = np.add.reduceat(elements, run_offsets(sizes)[:-1]).view(np.int64)
    buckets = similarity.buckets(minhash_signatures(elements, sizes, similarity.hashes))
    return (
        batch["doc_id"].take(row_indices),
        batch["version"].take(row_indices),
        starts,
        ends,
        item_ids,
        sizes,
        buckets,
    )


def _candidate_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple:
    texts_with_spans = zip(
        decode_texts(batch["text"]), batch["wanted"].to_pylist(), strict=True
    )
    lines_by_item = {
        span["item"]: text[span["start"] : span["end"]]
        for text, spans in texts_with_spans
        for span in spans
    }
    shingle_sets = _shingle_sets(
        TokenizedTexts.of(list(lines_by_item.values())),
        similarity.shingle_words,
        np.ones(len(lines_by_item), bool),
    )
    return list(lines_by_item), to_list_array(*shingle_sets)


def _remove_spans(windows: WindowSelector, batch: pa.RecordBatch) -> tuple:
    texts = decode_texts(batch["text"])
    repeated_spans = resolve_repeated_spans(windows, texts, batch["ends"].to_pylist())
    cleaned_texts, removed_spans = [], []
    for text, passage_spans, paragraph_spans in zip(
        texts, repeated_spans, batch["paragraphs"].to_pylist(), strict=True
    ):
        spans = _merge_spans(text, [*passage_spans, *map(tuple, paragraph_spans or ())])
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned_texts.append(
            "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
        )
        removed_spans.append(spans)
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    return (
        batch["doc_id"],
        pa.array(cleaned_texts, pa.string(), mask=is_null),
        removed_spans,
    )


def _merge_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge spans that overlap or have no alphanumeric characters between them."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and not any(map(str.isalnum, text[merged[-1][1] : start])):
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
