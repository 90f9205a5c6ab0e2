"""Helpers for passing texts to NumPy in small batches and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from sharesift.llm.hashing import run_offsets
from sharesift.operators.joins import BROADCAST_BYTES_KEY, DEFAULT_BROADCAST_BYTES
from sharesift.operators.lineage import materialize_and_measure
from sharesift.session import set_default_arrow_batch_size, get_shuffle_partitions

# Working arrays are about fifty times the size of their text and should fit in the CPU cache.
BYTES_PER_BATCH = 256 * 1024
# Minimum size counted per text, so that a batch of tiny texts also stays small.
BYTES_PER_TEXT = 512
ROWS_PER_READER = 10_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it can be reused and survives executor loss."""
    return _checkpoint_and_measure(df)[0]


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning. Otherwise Spark will not split skewed keys in a join with it."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint a table that will be joined to the texts, and estimate its size.

    If it fits within the broadcast limit, broadcast it to avoid shuffling the texts.
    """
    df, metrics = _checkpoint_and_measure(
        df, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return (
        F.broadcast(df)
        if (metrics["size"] or 0) <= get_broadcast_limit(df.sparkSession)
        else df
    )


def draw_rows(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows whose distinct keys hash lowest. A prefilter keeps the sort small."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53
    return (
        df.where(hash_fraction * df.count() < 1.1 * sample_size + 100)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )


def text_version() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``, so offsets are applied to the right row."""
    return F.hash("text")


def retain_freed_memory() -> None:
    """Allocate and free a large block so that the C allocator stops returning smaller ones to the OS.

    Reacquiring that memory for every batch would double a task's runtime.
    """
    np.empty(30 * 1024 * 1024, np.uint8)


def slice_by_bytes(
    texts: pa.Array, batch_bytes: int = BYTES_PER_BATCH
) -> Iterator[slice]:
    """Return consecutive slices of about ``batch_bytes`` bytes. Longer texts are not split."""
    retain_freed_memory()
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), BYTES_PER_TEXT)
    _, starts = np.unique(run_offsets(sizes)[:-1] // batch_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def rebatch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into smaller ones by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths. Unsigned hashes become signed for Spark."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(run_offsets(lengths), pa.int32()), signed.ravel()
    )


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches with a ``text`` column. It returns columns for any number of rows."""
    return map_arrow_batches(
        df, lambda batches: map(func, rebatch_texts(batches)), schema
    )


def make_text_udf(
    func: Callable[[list[str]], Sequence],
    return_type: str,
    batch_bytes: int = BYTES_PER_BATCH,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on small batches of texts and expects one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(decode_texts(texts[row_slice])), arrow_type)
            for row_slice in slice_by_bytes(texts, batch_bytes)
        ]
        return pa.concat_arrays(chunks)

    set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def _checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint and collect metrics, freeing upstream shuffle files at once and coalescing small results."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df, metrics = materialize_and_measure(df, count=F.count("*"), **aggregates)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    num_partitions = max(
        metrics["count"] // ROWS_PER_READER, spark.sparkContext.defaultParallelism
    )
    return df.coalesce(num_partitions), metrics
