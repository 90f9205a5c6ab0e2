"""Detect passages copied between documents, regardless of paragraph boundaries.

Each text is fingerprinted by a few overlapping word windows. Selection is content-defined, so all texts
containing a passage select the same windows within it. A run of windows shared with an earlier document
is then extended in both directions for as long as the two documents match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharesift.llm.collisions import find_hash_collisions
from sharesift.llm.hashing import odd_multipliers
from sharesift.llm.tasks import (
    to_list_array,
    checkpoint_for_join,
    decode_texts,
    map_texts,
    checkpoint_rows,
    hide_partitioning,
)
from sharesift.llm.words import TokenizedTexts

ROW_KEY = ["doc_id", "version"]
CONTEXT_SCHEMA = "window bigint, before binary, after binary"
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowSelector:
    """Selects windows so that any ``passage_words`` consecutive words contain a complete window."""

    passage_words: int

    @property
    def slack(self) -> int:
        """The difference between the passage length and the window width, in words."""
        return self.passage_words // 5

    @property
    def width(self) -> int:
        """The number of words in a window."""
        return self.passage_words - self.slack

    def choose(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of the selected windows, about one per ``slack`` words.

        Uses mod-sampling (Groot Koerkamp and Pibiri 2024): each passage selects the window at the offset
        of its minimum-hash short n-gram, modulo the number of windows in the passage.
        """
        num_windows = self.slack + 1
        ngram_size = min(4 + (self.width - 4) % num_windows, self.width)
        ngram_starts, hashes = words.grams(range(ngram_size))
        minimizers = np.zeros(len(words.hashes), np.uint64)
        minimizers[ngram_starts] = hashes & ~LOW_32_BITS_MASK | ngram_starts.astype(
            np.uint64
        )
        covered = 1
        num_ngrams = self.passage_words - ngram_size + 1
        while step := min(covered, num_ngrams - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        end_text_indices = words.text_of[self.passage_words - 1 :]
        passage_starts = np.flatnonzero(
            words.text_of[: len(end_text_indices)] == end_text_indices
        )
        is_selected = np.zeros(len(words.hashes), bool)
        is_selected[
            passage_starts
            + (
                (minimizers[passage_starts] & LOW_32_BITS_MASK).view(np.int64)
                - passage_starts
            )
            % num_windows
        ] = True
        starts = np.flatnonzero(is_selected)
        return starts, words.hashes[
            starts[:, None] + np.arange(self.width)
        ] @ odd_multipliers(self.width)


def find_repeat_boundaries(texts: DataFrame, windows: WindowSelector) -> DataFrame:
    """Return the boundary windows (``ends``) of repeated spans for each text that repeats an earlier document.

    An opening window carries the hashed words ``before`` it in the first document that contains it, and
    a closing window carries those ``after`` it.
    """
    schema = "doc_id bigint, version int, window array<bigint>, position array<int>"
    selected_windows = checkpoint_rows(
        map_texts(texts, partial(_choose, windows), schema)
    )
    collisions = checkpoint_rows(
        find_hash_collisions(selected_windows, "window").withColumn(
            "version", F.col("version").cast("int")
        )
    )
    doc_id_ranges = collisions.groupBy("window").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    shared_windows = hide_partitioning(
        doc_id_ranges.where(F.col("keeper") < F.col("last")).drop("last")
    )

    window_spec = Window.partitionBy(*ROW_KEY).orderBy("position")
    position = F.col("position")
    gaps = {
        "opens": position - F.lag(position).over(window_spec),
        "closes": F.lead(position).over(window_spec) - position,
    }
    boundaries = checkpoint_rows(
        collisions.join(shared_windows, "window")
        .where(F.col("doc_id") != F.col("keeper"))
        .withColumns(
            {name: F.isnull(gap) | (gap > windows.width) for name, gap in gaps.items()}
        )
        .where(F.col("opens") | F.col("closes"))
    )

    originals = boundaries.select(F.col("keeper").alias("doc_id"), "window").distinct()
    requested_windows = checkpoint_for_join(
        originals.groupBy("doc_id").agg(F.collect_list("window").alias("wanted"))
    )
    contexts = (
        map_texts(
            texts.join(requested_windows, "doc_id"),
            partial(_extract_window_contexts, windows),
            CONTEXT_SCHEMA,
        )
        .groupBy("window")
        .agg(F.min(F.struct("before", "after")).alias("around"))
    )
    before = F.when(F.col("opens"), F.col("around.before")).alias("before")
    after = F.when(F.col("closes"), F.col("around.after")).alias("after")
    grouped_by_text = boundaries.join(hide_partitioning(contexts), "window").groupBy(
        ROW_KEY
    )
    return grouped_by_text.agg(
        F.collect_list(F.struct("position", before, after)).alias("ends")
    )


def resolve_repeated_spans(
    windows: WindowSelector, texts: list[str], boundaries: list[list | None]
) -> list[list[tuple[int, int]]]:
    """Convert the output of ``find_repeat_boundaries`` to each text's repeated spans, in code points."""
    words = TokenizedTexts.of(
        [
            text if text_boundaries else ""
            for text, text_boundaries in zip(texts, boundaries, strict=True)
        ]
    )
    spans = []
    for text_index, text_boundaries in enumerate(boundaries):
        starts, stops = [], []
        for boundary in text_boundaries or ():
            window_start = words.bounds[text_index] + boundary["position"]
            before, after = _hash_context(windows, words, window_start)
            if boundary["before"] is not None:
                starts.append(
                    words.starts[
                        window_start
                        - _count_common_prefix_words(before, boundary["before"])
                    ]
                )
            if boundary["after"] is not None:
                stops.append(
                    words.ends[
                        window_start
                        + windows.width
                        - 1
                        + _count_common_prefix_words(after, boundary["after"])
                    ]
                )
        spans.append(list(zip(sorted(starts), sorted(stops), strict=True)))
    return spans


def _choose(windows: WindowSelector, batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts.of(decode_texts(batch["text"]))
    starts, hashes = windows.choose(words)
    text_indices = words.text_of[starts]
    counts = np.bincount(text_indices, minlength=len(batch))
    positions = starts - words.bounds[text_indices]
    return (
        batch["doc_id"],
        batch["version"],
        to_list_array(hashes, counts),
        to_list_array(positions, counts),
    )


def _extract_window_contexts(windows: WindowSelector, batch: pa.RecordBatch) -> tuple:
    words = TokenizedTexts.of(decode_texts(batch["text"]))
    starts, hashes = windows.choose(words)
    requested = list(map(set, batch["wanted"].to_pylist()))
    selected = zip(
        starts.tolist(),
        words.text_of[starts].tolist(),
        hashes.view(np.int64).tolist(),
        strict=True,
    )
    contexts = [
        (window, *_hash_context(windows, words, start))
        for start, text_index, window in selected
        if window in requested[text_index]
    ]
    return tuple(zip(*contexts, strict=True)) or ([], [], [])


def _hash_context(
    windows: WindowSelector, words: TokenizedTexts, start: int
) -> tuple[bytes, bytes]:
    """Return four-byte hashes of the words before and after a window within its text, nearest first."""
    text_index = words.text_of[start]
    end = start + windows.width
    before = words.hashes[max(start - windows.slack, words.bounds[text_index]) : start][
        ::-1
    ]
    after = words.hashes[end : min(end + windows.slack, words.bounds[text_index + 1])]
    return before.astype("<u4").tobytes(), after.astype("<u4").tobytes()


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    return len(commonprefix([left, right])) // 4
