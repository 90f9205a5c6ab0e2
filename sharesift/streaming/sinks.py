"""Sinks that write micro-batches to the store with exactly-once semantics across restarts.

Spark replays an unfinished batch from its checkpoint with the same id and rows. Writes are
idempotent because the store commits each id only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharesift.operators.frames import union_by_name
from sharesift.operators.joins import lookup_join
from sharesift.sources.store import VERSION, TableStore

MAX_UNFOLDED_BATCHES = 16
BATCHES_PER_START = 10**9


def drain(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    start: int = 0,
) -> None:
    """Process all data available since the named stream's last checkpoint in the store, then stop.

    A new ``start`` uses a fresh checkpoint and offsets the batch ids to avoid collisions with earlier ones.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}/{start}")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, start * BATCHES_PER_START + batch_id
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_run_id(batch_id: int) -> str:
    """Return the run id used for a micro-batch's writes."""
    return f"batch-{batch_id}"


def append_batch(
    store: TableStore,
    table: str,
    rows: DataFrame,
    batch_id: int,
    split_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if store.has_run(table, batch_run_id(batch_id)):
        # Stateful operators commit their state only after their output has been fully consumed.
        rows.write.format("noop").mode("append").save()
    else:
        store.append(
            table,
            _repartition_for_write(rows, split_by),
            batch_run_id(batch_id),
            split_by=split_by,
        )


def build_partition_filter(values: DataFrame) -> Column:
    """Build an IN predicate from a single-column DataFrame. Literal values enable partition pruning."""
    (name,) = values.columns
    return F.col(name).isin([value for (value,) in values.distinct().collect()])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which new rows for a key replace all existing rows for that key.

    Upserts are append-only, so their cost scales with the batch size, not the table size. Reads keep
    each key's rows with the highest ``newest_by`` values, by default those written last. Appended
    batches are compacted periodically. ``split_by`` lists the key columns to partition by.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    newest_by: Sequence[str] = (VERSION,)
    split_by: Sequence[str] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the full set of rows for each changed key. A stream's first batch overwrites the table."""
        if batch_id % BATCHES_PER_START == 0 and not self.store.has_run(
            self.name, batch_run_id(batch_id)
        ):
            self._replace(rows, batch_run_id(batch_id))
            return
        append_batch(self.store, self.name, rows, batch_id, self.split_by)
        if len(self.store.live_versions(self.name)) > MAX_UNFOLDED_BATCHES:
            self._replace(self.read(), f"fold-{batch_id}")

    def read(self) -> DataFrame:
        """Return the current rows for every key."""
        if len(self.store.live_versions(self.name)) == 1:
            return self.store.read(self.name)
        return self._newest(self.store.read(self.name, with_version=True))

    def with_stored(self, rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Union ``rows`` with the table's current rows that match ``lookup_keys``.

        All stored rows for a key must share the same lookup column values. Only matching partitions are read.
        """
        if not self.store.exists(self.name):
            return rows
        stored = self.store.read(self.name, with_version=True)
        for partition_col in self.split_by:
            stored = stored.where(
                build_partition_filter(lookup_keys.select(partition_col))
            )
        matched = lookup_join(
            stored, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )
        return union_by_name([self._newest(matched), rows])

    def _replace(self, rows: DataFrame, run_id: str) -> None:
        repartitioned = _repartition_for_write(rows, self.split_by)
        self.store.replace(
            self.name, repartitioned, run_id, allow_empty=True, split_by=self.split_by
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.newest_by))
        ranked = rows.withColumn("_rank", F.rank().over(window))
        return ranked.where(F.col("_rank") == 1).drop("_rank", VERSION)


def _repartition_for_write(rows: DataFrame, split_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid every task writing a small file to every partition."""
    return rows.hint("rebalance", *split_by) if split_by else rows
