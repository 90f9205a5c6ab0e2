"""Detect benchmark contamination in training text, including edited and partial copies.

Word n-grams from the benchmark items serve as seeds, weighted by their rarity in the corpus. Passages
with enough nearby seed hits are aligned with the item (Smith and Waterman 1981). Items are sent to the
executors in blocks of bounded size, so the corpus text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.llm.hashing import KeyTable, run_offsets, expand_runs
from sharesift.llm.tasks import (
    decode_texts,
    map_arrow_batches,
    checkpoint_rows,
    slice_by_bytes,
    rebatch_texts,
    make_text_udf,
)
from sharesift.llm.words import TokenizedTexts

# Alignment scoring: +2 per matching word, -1 per substitution, insertion or deletion.
MATCH, EDIT = 2, 1
MATCHES_TYPE = (
    "array<struct<score: double, item_id: bigint, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    The alignment must score at least as high as a verbatim copy of the fraction ``share`` of the item,
    clamped between ``min_words`` and ``enough_words`` words. Shorter items must match in full.

    A seed that occurs once per 2^n corpus words has a weight of n bits, capped at ``max_seed_bits``.
    A passage is aligned if its seed weights reach ``passage_bits`` or half of the item's total. Two
    rare seeds are enough, as are several common ones, such as those of a widely copied item. An n-gram
    that occurs more than ``template_count`` times across the items is treated as boilerplate and is not
    used as a seed for items that consist mostly of other n-grams.
    """

    seed_words: int = 3
    max_seed_bits: float = 20.0
    passage_bits: float = 30.0
    template_count: int = 64
    share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    block_bytes: int = 8 * 1024 * 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the best match's ``item_id`` and ``score``, and ``matches`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each match has a score (1 for a full verbatim
    copy) and ``start`` and ``end`` offsets in code points. Tied scores and duplicate item texts resolve
    to the lowest ID. Null texts, empty texts and items shorter than a seed never match. Rows are matched
    on text regardless of ID. Other columns are ignored. Empty input produces empty output.
    """
    annotated = _with_matches(
        docs.select("doc_id", "text"), benchmark, config or MatchConfig()
    )
    sort_keys = F.transform(
        "matches",
        lambda match: F.struct((-match["score"]).alias("loss"), match["item_id"]),
    )
    best_match = F.array_min(sort_keys).cast("struct<loss: double, item_id: bigint>")
    return annotated.select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(-best_match["loss"], F.lit(0.0)).alias("score"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    annotated = _with_matches(docs, benchmark, config or MatchConfig())
    return annotated.where(F.size("matches") == 0).select("row.*")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and its exclusive end offset in the passage, in words."""
    gap_costs = EDIT * np.arange(len(passage) + 1)
    row, best_scores = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, -EDIT)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - EDIT), 0)
        # The gap penalty is linear, so a running maximum handles all horizontal gaps in one pass.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


class SeedIndex:
    """Inverted index from seeds to a block of benchmark items, sorted by seed hash."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.matching = config
        self.item_ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        chunks = []
        for chunk_slice in slice_by_bytes(texts):
            tokens = TokenizedTexts.of(decode_texts(texts[chunk_slice]))
            starts, hashes = tokens.grams(range(config.seed_words))
            chunks.append(
                (
                    tokens.hashes,
                    tokens.counts,
                    hashes,
                    tokens.text_of[starts] + chunk_slice.start,
                )
            )
        self.words, self.lengths, hashes, item_indices = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        self.bounds = run_offsets(self.lengths)

        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_template = counts[inverse] > config.template_count
        is_mostly_template = (
            np.bincount(item_indices, is_template - 0.5, len(self.lengths)) >= 0
        )
        seed_indices = np.flatnonzero(~is_template | is_mostly_template[item_indices])
        seed_indices = seed_indices[np.argsort(hashes[seed_indices])]
        seeds, self.uses = np.unique(hashes[seed_indices], return_counts=True)
        self.table, self.owners, self.first_use = (
            KeyTable(seeds),
            item_indices[seed_indices],
            run_offsets(self.uses),
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Count each seed's occurrences in a partition. An extra final slot holds the total word count."""
        counts = np.zeros(len(self.uses) + 1, np.int64)
        for batch in rebatch_texts(batches):
            tokens = TokenizedTexts.of(decode_texts(batch["text"]))
            np.add.at(counts, self._hits(tokens)[1], 1)
            counts[-1] += len(tokens.hashes)
        yield np.flatnonzero(counts), counts[counts > 0]

    def matches(
        self, seed_bits: np.ndarray, min_bits: np.ndarray, texts: list[str]
    ) -> list[list[tuple]]:
        """Return each text's matches, given per-seed weights ``seed_bits`` and per-item thresholds ``min_bits``."""
        config = self.matching
        tokens = TokenizedTexts.of(texts)
        matches_by_text: list[list[tuple]] = [[] for _ in texts]
        for item, first_hit, last_hit in self._passages(tokens, seed_bits, min_bits):
            text_index = tokens.text_of[first_hit]
            length = self.lengths[item]
            start = max(first_hit - length, tokens.bounds[text_index])
            passage = tokens.hashes[
                start : min(
                    last_hit + config.seed_words + length, tokens.bounds[text_index + 1]
                )
            ]
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            score, end = align(item_words, passage)
            if score >= MATCH * min(
                length,
                max(config.share * length, config.min_words),
                config.enough_words,
            ):
                _, match_length = align(item_words[::-1], passage[:end][::-1])
                span = (
                    tokens.starts[start + end - match_length],
                    tokens.ends[start + end - 1],
                )
                matches_by_text[text_index].append(
                    (score / (MATCH * length), self.item_ids[item], *span)
                )
        return [list(dict.fromkeys(matches)) for matches in matches_by_text]

    def _hits(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = tokens.grams(range(self.matching.seed_words))
        hit_indices, seeds = self.table.find(hashes)
        return starts[hit_indices], seeds

    def _passages(
        self, tokens: TokenizedTexts, seed_bits: np.ndarray, min_bits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (item, first position, last position) per candidate run of hits at most an item's length apart."""
        positions, seeds = self._hits(tokens)
        hit_indices, posting_offsets = expand_runs(self.uses[seeds])
        items = self.owners[self.first_use[seeds[hit_indices]] + posting_offsets]
        order = np.argsort(items, kind="stable")
        items = items[order]
        positions = positions[hit_indices[order]]
        seeds = seeds[hit_indices[order]]
        starts = np.flatnonzero(
            (np.diff(items, prepend=-1) != 0)
            | (np.diff(tokens.text_of[positions], prepend=-1) != 0)
            | (np.diff(positions, prepend=0) > self.lengths[items])
        )
        ends = np.append(starts, len(items))[1:] - 1
        selected = np.add.reduceat(seed_bits[seeds], starts) >= min_bits[items[starts]]
        return zip(
            items[starts[selected]],
            positions[starts[selected]],
            positions[ends[selected]],
            strict=True,
        )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each input ``row`` as a struct with its ``matches``. Tasks hold only one block of items at a time."""
    items = checkpoint_rows(
        benchmark.where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id").cast("bigint").alias("item_id"))
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / config.block_bytes
    )
    result = docs.select(
        F.struct("*").alias("row"), F.array().cast(MATCHES_TYPE).alias("matches")
    )
    for i in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == i
        ).toArrow()
        if len(block):
            matches = _search(
                docs, SeedIndex(block.sort_by("text"), config), F.col("row.text")
            )
            result = (checkpoint_rows(result) if i else result).withColumn(
                "matches", F.concat("matches", matches)
            )
    return result


def _search(docs: DataFrame, index: SeedIndex, text: Column) -> Column:
    """Weight the seeds by inverse corpus frequency and return a column of matches for ``text``."""
    seed_counts = (
        map_arrow_batches(docs.select("text"), index.count, "seed bigint, n bigint")
        .groupBy("seed")
        .sum("n")
    )
    seeds, totals = (column.to_numpy() for column in seed_counts.toArrow())
    counts = np.ones(len(index.uses) + 1)
    counts[seeds] = totals
    seed_bits = np.minimum(
        np.log2(counts[-1] / counts[:-1]), index.matching.max_seed_bits
    )
    item_bits = np.bincount(
        index.owners, np.repeat(seed_bits, index.uses), len(index.lengths)
    )
    min_bits = np.minimum(item_bits / 2, index.matching.passage_bits)
    return make_text_udf(partial(index.matches, seed_bits, min_bits), MATCHES_TYPE)(
        text
    )
