"""Reliable checkpointing, so that reused results are computed once and survive executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sharesift.session import get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to the shared directory. Select first, as a checkpoint blocks column pruning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows and compute aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows and count them in the same pass."""
    checkpointed_df, metrics = materialize_and_measure(rows, size=F.count("*"))
    return checkpointed_df, metrics["size"]


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= num_cores
        else scan.repartition(num_cores)
    )
