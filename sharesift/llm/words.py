"""Tokenize a batch of texts into hashed words without allocating a Python object per word.

A word is a case-insensitive sequence of letters, marks and digits. Scripts written without
spaces produce one word per character.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from sharesift.llm.hashing import (
    GOLDEN_GAMMA,
    run_offsets,
    splitmix64,
    mix64,
    expand_runs,
)

UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
SEPARATOR, SPACED, UNSPACED = range(3)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in flat arrays. Text i spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets within each word's source text. ``stems`` holds
    word prefix hashes, with one array per requested prefix length.
    """

    hashes: np.ndarray
    stems: list[np.ndarray]
    text_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], stem_lengths: tuple[int, ...] = ()) -> TokenizedTexts:
        """Tokenize the texts and hash each word."""
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_types, values = (
            table.take(code_points) for table in _character_tables(code_points)
        )
        is_boundary = (char_types[1:] != char_types[:-1]) | (char_types[1:] == UNSPACED)
        starts = np.flatnonzero(is_boundary & (char_types[1:] != SEPARATOR)) + 1
        ends = np.flatnonzero(is_boundary & (char_types[:-1] != SEPARATOR)) + 1

        # Use one polynomial hash per batch; dividing by a word's first power makes it position-independent.
        powers = np.cumprod(np.full(len(code_points), GOLDEN_GAMMA))
        values *= powers
        inverse_powers = powers[::-1][starts] * np.uint64(
            pow(int(powers[-1]), -1, 2**64)
        )
        hashes = mix64(np.add.reduceat(values, starts) * inverse_powers)
        stem_spans = (
            np.stack([starts, np.minimum(starts + n, ends)], axis=1).ravel()
            for n in stem_lengths
        )
        stems = [
            mix64(np.add.reduceat(values, spans)[::2] * inverse_powers)
            for spans in stem_spans
        ]

        text_starts = (
            run_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        bounds = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        base_offsets = text_starts[text_indices]
        return cls(
            hashes,
            stems,
            text_indices,
            starts - base_offsets,
            ends - base_offsets,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def grams(self, offsets: range | tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram within a text, given ascending word offsets.

        ``range(3)`` produces trigrams, and ``(0, 2)`` produces bigrams that skip one word.
        """
        count = max(len(self.hashes) - offsets[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset in offsets:
            hashes += self.hashes[offset : offset + count]
            hashes *= GOLDEN_GAMMA + np.uint64(2 * offset)
        start_indices = np.flatnonzero(
            self.text_of[:count] == self.text_of[offsets[-1] :]
        )
        return start_indices, mix64(hashes[start_indices])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the shingle count per text.

        A text shorter than ``width`` produces one shingle of all its words, or none if it has no words.
        """
        counts = self.counts
        short_texts = np.flatnonzero((counts > 0) & (counts < width))
        text_idx, word_idx = expand_runs(counts[short_texts])
        short_hashes = np.zeros(len(short_texts), np.uint64)
        np.add.at(
            short_hashes,
            text_idx,
            splitmix64(
                self.hashes[self.bounds[short_texts][text_idx] + word_idx], word_idx
            ),
        )
        shingle_counts = np.maximum(counts - width + 1, 0)
        hashes = np.insert(
            self.grams(range(width))[1],
            run_offsets(shingle_counts)[short_texts],
            short_hashes,
        )
        return hashes, np.maximum(shingle_counts, counts > 0)


def _character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character type and hash lookup tables for the given code points. Separators hash to 0."""
    counts = np.bincount(code_points)
    char_types = np.zeros(len(counts), np.uint8)
    lowercase_codes = np.zeros(len(counts), np.uint64)
    for code in np.flatnonzero(counts).tolist():
        character = chr(code)
        if unicodedata.category(character)[0] in "LMN":
            char_types[code] = (
                UNSPACED
                if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
                else SPACED
            )
            lowercase_codes[code] = ord(character.lower()[0])
    return char_types, mix64(lowercase_codes)
