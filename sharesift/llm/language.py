"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is greedily parsed into phrases: the longest substring found in a language's sample, plus the
first mismatching byte. A suffix automaton of the sample finds them with one transition per byte. The
phrase count times the bits per phrase estimates cross entropy, and the language with the lowest
estimate is predicted.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.llm.tasks import decode_texts, make_text_udf

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# State ids must fit in 16 bits, and an automaton has fewer than two states per sample byte.
MAX_SAMPLE_BYTES = 32_000
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases can span lanes.
LANE_BYTES = 512
LEAD_BYTES = 128
BYTES_PER_BATCH = 2 * 1024 * 1024
PIECE_BYTES = 200
# Digits, punctuation and control characters say little about a language, so they become spaces.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def normalized(text: str) -> bytes:
    """Return the text as lowercase UTF-8, with a single space before, between and after its words."""
    return b" ".join([b"", *text.lower().encode().translate(LETTERS_ONLY).split(), b""])


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a sample. The transition ``moves[state, symbols[byte]]`` is 0 on a mismatch."""

    symbols: np.ndarray
    moves: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one byte at a time (Blumer et al. 1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = clone
                    state = suffix_links[state]

        alphabet = sorted(set(sample))
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = range(1, len(alphabet) + 1)
        transitions = np.zeros((len(edges), len(alphabet) + 1), np.uint16)
        for state, targets in enumerate(edges):
            for byte, target in targets.items():
                transitions[state, symbols[byte]] = target
        return cls(symbols, transitions, len(sample))

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode a sample offset plus one byte. This normalizes for sample length."""
        return math.log2(self.sample_bytes) + 8

    def restarts(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count resets to the initial state per lane (column), treating the lanes as one continuous input.

        Parses from different offsets converge quickly, so a lane's trailing bytes almost always
        predict the next lane's start state. Lanes with a mispredicted start state are reparsed.
        """
        _, predicted_states = self._side_by_side(
            np.zeros(byte_matrix.shape[1], np.uint16), byte_matrix[-LEAD_BYTES:]
        )
        start_states = np.insert(predicted_states, 0, 0)[:-1]
        counts, end_states = self._side_by_side(start_states, byte_matrix)
        for lane in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                counts[lane], end_states[lane] = self._alone(
                    int(start_states[lane]), byte_matrix[:, lane]
                )
                lane += 1
        return counts

    def _side_by_side(
        self, states: np.ndarray, byte_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self.moves.ravel()
        num_symbols = np.intp(self.moves.shape[1])
        counts = np.zeros_like(states)
        for byte_row in byte_matrix:
            states = transitions.take(
                states * num_symbols + self.symbols.take(byte_row)
            )
            counts += states == 0
        return counts, states

    def _alone(self, state: int, lane: np.ndarray) -> tuple[int, int]:
        count = 0
        for symbol in self.symbols.take(lane).tolist():
            state = self.moves.item(state, symbol)
            count += state == 0
        return count, state


def count_phrases(automata: list[SuffixAutomaton], texts: list[bytes]) -> np.ndarray:
    """Return phrase counts with one row per automaton and one column per normalized text."""
    sizes = np.array(list(map(len, texts)), np.int64)
    lane_counts = sizes // LANE_BYTES + 1
    padded = b"".join(
        text.ljust(n * LANE_BYTES, b"\0")
        for text, n in zip(texts, lane_counts, strict=True)
    )
    byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
    # Padding never matches a sample. Its first byte ends the last phrase; the rest must not be counted.
    extra_padding = lane_counts * LANE_BYTES - sizes - 1
    text_indices = np.repeat(np.arange(len(texts)), lane_counts)
    return np.array(
        [
            np.bincount(text_indices, automaton.restarts(byte_matrix), len(texts))
            - extra_padding
            for automaton in automata
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one suffix automaton per language."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``. Each additional phrase halves a language's odds.

        Ties are broken by language name. Texts that are null or contain no letters get ``und`` with
        score 0, as do all texts if the model has no languages.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.automata:
            return unknown
        predict_udf = make_text_udf(
            self._choose, "struct<lang_pred: string, score: double>", BYTES_PER_BATCH
        )
        return F.when(text.rlike(LETTER_PATTERN), predict_udf(text)).otherwise(unknown)

    def _choose(self, texts: list[str]) -> list[tuple[str, float]]:
        languages = sorted(self.automata)
        automata = [self.automata[lang] for lang in languages]
        phrase_bits = np.array([automaton.bits_per_phrase for automaton in automata])
        costs = (
            count_phrases(automata, list(map(normalized, texts)))
            * (phrase_bits / phrase_bits.max())[:, None]
        )
        scores = 1 / np.exp2(costs.min(axis=0) - costs).sum(axis=0)
        return [
            (languages[best], score)
            for best, score in zip(costs.argmin(axis=0), scores, strict=True)
        ]


def fit_languages(
    docs: DataFrame, sample_documents: int = 300, total_bytes: int = 1_000_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    Each language's sample consists of random chunks from about ``sample_documents`` distinct texts,
    selected by hash. Samples are capped at 32,000 bytes each and ``total_bytes`` combined, which
    bounds the model size. Duplicate texts count once; other columns are ignored.
    """
    labelled_df = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    ).select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 11).alias("lot"))
    counts_df = labelled_df.select("lang", "lot").distinct().groupBy("lang").count()
    max_languages = total_bytes // PIECE_BYTES
    counts_by_language = dict(counts_df.take(max_languages + 1))
    if not counts_by_language:
        return LanguageModel({})
    if len(counts_by_language) > max_languages:
        raise ValueError(
            f"{total_bytes} bytes are too few for over {max_languages} languages"
        )
    sample_bytes = min(MAX_SAMPLE_BYTES, total_bytes // len(counts_by_language))

    def build_automaton(texts: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            _build_sample(decode_texts(texts.sort_by("lot")["text"]), sample_bytes)
        )
        arrays = {
            "symbols": [automaton.symbols.tobytes()],
            "moves": [automaton.moves.tobytes()],
        }
        return pa.table(
            {"lang": texts["lang"][:1], **arrays, "size": [automaton.sample_bytes]}
        )

    count_map = F.map_from_arrays(
        F.lit(list(counts_by_language)), F.lit(list(counts_by_language.values()))
    )
    sampled_df = labelled_df.where(
        F.col("lot") / 2**53 < sample_documents / count_map[F.col("lang")]
    ).distinct()
    automata_df = sampled_df.groupBy("lang").applyInArrow(
        build_automaton, "lang string, symbols binary, moves binary, size bigint"
    )
    automata = {}
    for lang, symbols, transition_bytes, size in automata_df.collect():
        transitions = np.frombuffer(transition_bytes, np.uint16).reshape(
            -1, max(symbols) + 1
        )
        automata[lang] = SuffixAutomaton(
            np.frombuffer(symbols, np.uint8), transitions, size
        )
    return LanguageModel(automata)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, based only on its full text, regardless of id."""
    return docs.select("doc_id", model.predict(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def _build_sample(texts: list[str], max_bytes: int) -> bytes:
    """Sample random chunks from the texts round-robin, so that long texts do not dominate.

    Lines shared by several texts are boilerplate, often in another language, and are excluded unless
    the text has no other content.
    """
    doc_frequencies = Counter(line for text in texts for line in set(text.split("\n")))
    cleaned_texts = (
        " ".join(line for line in text.split("\n") if doc_frequencies[line] == 1)
        or text
        for text in texts
    )
    rng = np.random.default_rng(0)
    chunks = [
        (
            round_index,
            text_index,
            text[chunk_index * PIECE_BYTES : (chunk_index + 1) * PIECE_BYTES],
        )
        for text_index, text in enumerate(map(normalized, cleaned_texts))
        for round_index, chunk_index in enumerate(
            rng.permutation(math.ceil(len(text) / PIECE_BYTES))
        )
    ]
    return b"".join(dict.fromkeys(chunk for _, _, chunk in sorted(chunks)))[:max_bytes]
