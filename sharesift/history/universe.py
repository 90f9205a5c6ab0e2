"""Detect and apply changes between two versions of the ticker universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.operators.frames import relabel
from sharesift.operators.joins import lookup_join

TRACKED_COLUMNS = ("name", "index_name")


def diff_universes(old: DataFrame, new: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Return one row per changed ticker, classified as ``joined``, ``left``, ``moved`` or ``renamed``.

    A missing ticker is ``unknown`` rather than ``left`` if its old ``index_name`` is in ``unreadable``.
    """
    old, new = (
        relabel(df, {field: f"{prefix}_{field}" for field in TRACKED_COLUMNS})
        for prefix, df in (("old", old), ("new", new))
    )
    unreadable_indices = (
        unreadable.select("index_name", F.lit(True))
        .toDF("old_index_name", "is_unread")
        .distinct()
    )
    has_moved = ~F.col("old_index_name").eqNullSafe(F.col("new_index_name"))
    change_kind = (
        F.when(F.isnull("old_index_name"), "joined")
        .when(F.isnull("new_index_name") & F.col("is_unread"), "unknown")
        .when(F.isnull("new_index_name"), "left")
        .when(has_moved, "moved")
        .otherwise("renamed")
    )
    is_renamed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    changed_df = old.join(new, "ticker", "full").where(has_moved | is_renamed)
    return lookup_join(
        changed_df, unreadable_indices, ["old_index_name"], "left"
    ).select(
        "ticker", change_kind.alias("change_kind"), *changed_df.drop("ticker").columns
    )


def apply_changes(universe: DataFrame, changes: DataFrame) -> DataFrame:
    """Idempotently apply upserts and deletes to the universe, skipping ``unknown`` changes."""
    confirmed_changes = changes.where(F.col("change_kind") != "unknown")
    upserts = confirmed_changes.where(F.col("change_kind") != "left").select(
        "ticker", *(F.col(f"new_{field}").alias(field) for field in TRACKED_COLUMNS)
    )
    return universe.join(confirmed_changes, "ticker", "left_anti").unionByName(upserts)
