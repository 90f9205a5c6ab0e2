"""Helpers for array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def literal_array(values: list, data_type: ArrayType | str) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def elements_at(values: Column, indices: Column) -> Column:
    """Return the elements at the given zero-based indices, with null for any out-of-bounds index."""
    return evaluate_once(
        values, lambda arr: F.transform(indices, lambda i: F.get(arr, i))
    )
