"""Find the few hashes that occur more than once without creating a Spark row for every hash.

Tasks sort their hashes and shuffle them as packed runs, one per hash partition. A hash that repeats
within a task is already a known duplicate, so only a single marker is sent to its partition. This
avoids skew even when one hash appears in a third of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.llm.hashing import mix64
from sharesift.llm.tasks import retain_freed_memory, map_arrow_batches
from sharesift.session import get_shuffle_partitions

ENTRIES_AT_ONCE = 80_000
UNSETTLED, MARKER, REPEATED = range(3)


def find_hash_collisions(rows: DataFrame, hashes: str) -> DataFrame:
    """Explode the array column ``hashes`` and keep the entries whose hash occurs at least twice.

    The other columns must be integers or integer arrays of the same length as ``hashes``, without
    nulls. All columns are returned as bigint. The input is scanned twice.
    """
    names = [hashes, *rows.drop(hashes).columns]
    num_entries = rows.agg(F.sum(F.size(hashes))).first()[0] or 0
    ranges = max(
        math.ceil(num_entries / ENTRIES_AT_ONCE),
        get_shuffle_partitions(rows.sparkSession),
    )
    packed = map_arrow_batches(
        rows.select(names),
        partial(_pack_entries, ranges),
        "range bigint, entries binary",
    )
    schema = ", ".join(f"{name} bigint" for name in names)
    return packed.groupBy("range").applyInArrow(
        lambda runs: _filter_collisions(names, runs), schema
    )


def _explode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the exploded rows as matrices of about ``ENTRIES_AT_ONCE`` rows."""
    buffer = []
    for batch in batches:
        row_indices = pc.list_parent_indices(batch[0])
        columns = [
            c.flatten() if pa.types.is_list(c.type) else c.take(row_indices)
            for c in batch.columns
        ]
        for start in range(0, len(row_indices), ENTRIES_AT_ONCE):
            buffer.append(
                np.column_stack(
                    [c[start : start + ENTRIES_AT_ONCE].to_numpy() for c in columns]
                )
            )
            if sum(map(len, buffer)) >= ENTRIES_AT_ONCE:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _pack_entries(ranges: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    retain_freed_memory()
    for entries in _explode_entries(batches):
        duplicate_indices, marker_indices = _find_duplicate_hashes(entries[:, 0])
        states = np.repeat([UNSETTLED, MARKER], [len(entries), len(marker_indices)])
        states[duplicate_indices] = REPEATED
        entries = np.column_stack(
            [np.concatenate([entries, entries[marker_indices]]), states]
        )
        partition_keys = np.where(
            states == REPEATED, entries.sum(axis=1), entries[:, 0]
        )
        partition_ids = (
            mix64(partition_keys.view(np.uint64)) % np.uint64(ranges)
        ).view(np.int64)
        order = np.argsort(partition_ids)
        starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
        yield partition_ids[order[starts]], [
            run.tobytes() for run in np.split(entries[order], starts[1:])
        ]


def _filter_collisions(names: list[str], runs: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(runs["entries"].to_pylist()), np.int64).reshape(
        -1, len(names) + 1
    )
    duplicate_indices, _ = _find_duplicate_hashes(entries[:, 0])
    is_collision = entries[:, -1] == REPEATED
    is_collision[duplicate_indices] = entries[duplicate_indices, -1] != MARKER
    return pa.table(list(entries[is_collision, :-1].T), names=names)


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated hashes, and one representative index per duplicated value."""
    order = np.argsort(hashes)
    equals_previous = np.concatenate(([False], np.diff(hashes[order]) == 0, [False]))
    return (
        order[equals_previous[:-1] | equals_previous[1:]],
        order[~equals_previous[:-1] & equals_previous[1:]],
    )
