"""NumPy hashing and ragged array utilities for processing text batches on executors."""

from __future__ import annotations

import numpy as np

# Constants of the SplitMix64 generator (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so that all output bits are pseudorandom."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def splitmix64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given zero-based index of each seed's SplitMix64 sequence."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by any of them permutes the 64-bit values."""
    return splitmix64(np.zeros(count, np.uint64), np.arange(count)) | 1


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - run_offsets(lengths)[run_ids]


def number_occurrences(hashes: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Number each hash's occurrences within its run from 0, so that filtering on 0 deduplicates the run."""
    keys = hashes + mix64(run_ids.astype(np.uint64))
    order = np.argsort(keys)
    positions = np.arange(len(keys))
    is_first = np.diff(keys[order], prepend=keys[:1]) != 0
    occurrence_indices = np.empty(len(keys), np.int64)
    occurrence_indices[order] = positions - np.maximum.accumulate(positions * is_first)
    return occurrence_indices


class KeyTable:
    """Sorted key array with a bitmap prefilter, for bulk hash lookups that mostly miss."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the table and the index of each one's first matching key."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
