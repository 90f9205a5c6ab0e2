"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.operators.lineage import materialize_and_measure
from sharesift.session import get_shuffle_partitions

BROADCAST_BYTES_KEY = "spark.sharesift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# A key with more than this fraction of the rows is hot, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null join keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``null_safe_join`` to a lookup table with few rows per key, such as per-group totals.

    The lookup table is broadcast if its measured size fits the configured limit. Otherwise, hot
    keys are salted and their lookup rows replicated per salt. Adaptive query execution is not
    enough: it does not optimize a skewed join if one side is an aggregate on the join key.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df, metrics = materialize_and_measure(
        lookup_df, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if (metrics["size"] or 0) <= broadcast_limit:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)

    key_hash = F.xxhash64(*keys)
    (hot_hashes,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    num_salts = F.when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
