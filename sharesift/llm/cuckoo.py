"""Cuckoo filter (Fan et al. 2014): uses a few bytes per key, has no false negatives and supports deletion."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping

import numpy as np

from sharesift.llm.hashing import MIX_MULTIPLIERS, run_offsets

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
TARGET_LOAD_FACTOR = 0.8
FINGERPRINT_MULTIPLIER = int(MIX_MULTIPLIERS[0] >> 24)

Integers = np.ndarray | int


class CuckooFilter:
    """Stores 16-bit fingerprints of random 64-bit keys. The false positive rate is about 1 in 10,000."""

    def __init__(self, table: bytes) -> None:
        self._table = bytearray(table)
        self._slots = memoryview(self._table).cast("H")
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct keys, leaving spare capacity."""
        num_buckets = (
            1
            << math.ceil(len(keys) / SLOTS_PER_BUCKET / TARGET_LOAD_FACTOR).bit_length()
        )
        while not (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))).add(
            keys
        ):
            num_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return bytes(self._table)

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys that are not already present. Return False if the filter is full and must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, bucket in zip(
            *(arr.tolist() for arr in _fingerprints_and_buckets(keys, self._mask)),
            strict=True,
        ):
            for _ in range(MAX_KICKS):
                if self._swap(bucket, fingerprint, 0, fingerprint):
                    break
                bucket = rng.choice(
                    (bucket, _alternate_bucket(bucket, fingerprint, self._mask))
                )
                slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
                fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing any other key could delete a colliding key's fingerprint."""
        for fingerprint, bucket in zip(
            *(arr.tolist() for arr in _fingerprints_and_buckets(keys, self._mask)),
            strict=True,
        ):
            if not self._swap(bucket, fingerprint, fingerprint, 0):
                raise KeyError("a key that is not in the filter cannot be removed")

    def _swap(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one ``old`` with ``new`` in either of the fingerprint's buckets. Return whether one was found."""
        for candidate in (bucket, _alternate_bucket(bucket, fingerprint, self._mask)):
            for slot in range(
                candidate * SLOTS_PER_BUCKET, (candidate + 1) * SLOTS_PER_BUCKET
            ):
                if self._slots[slot] == old:
                    self._slots[slot] = new
                    return True
        return False


class ShardedFilters:
    """Per-shard filters concatenated into one array for vectorized key lookups."""

    def __init__(self, tables: Mapping[int, bytes], shards: int) -> None:
        shard_tables = [
            tables.get(shard, bytes(2 * SLOTS_PER_BUCKET)) for shard in range(shards)
        ]
        self._buckets = np.frombuffer(b"".join(shard_tables), np.uint16).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._sizes = np.array(
            [len(table) // (2 * SLOTS_PER_BUCKET) for table in shard_tables]
        )
        self._starts = run_offsets(self._sizes)

    def contain(self, shards: Integers, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present in their shard's filter."""
        offsets = self._starts[shards]
        masks = self._sizes[shards] - 1
        fingerprints, primary = _fingerprints_and_buckets(keys, masks)
        slots = [
            self._buckets[offsets + bucket]
            for bucket in (primary, _alternate_bucket(primary, fingerprints, masks))
        ]
        return (np.hstack(slots) == fingerprints[:, None]).any(axis=1)


def _fingerprints_and_buckets(
    keys: np.ndarray, mask: Integers
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's nonzero fingerprint and its primary bucket."""
    return np.maximum(keys >> 48 & 0xFFFF, 1), keys & mask


def _alternate_bucket(
    bucket: Integers, fingerprint: Integers, mask: Integers
) -> Integers:
    """Return the other candidate bucket. The key is not needed, so stored fingerprints can be relocated."""
    return bucket ^ (fingerprint * FINGERPRINT_MULTIPLIER >> 16) & mask
