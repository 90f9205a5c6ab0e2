"""Timestamp arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def epoch_micros(stamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", stamp - F.expr(EPOCH), F.expr(MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(EPOCH) + F.expr(MICROSECOND) * micros


def epoch_nanos(stamp: Column) -> Column:
    """Convert a timestamp to epoch nanoseconds, as stored in reports; null on bigint overflow."""
    return F.try_multiply(epoch_micros(stamp), F.lit(1000))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return from_epoch_micros(floor_div(nanos, 1000))


def period_number(stamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(epoch_micros(stamp), duration_to_micros(duration))


def period_start(stamp: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return from_epoch_micros(
        period_number(stamp, duration) * duration_to_micros(duration)
    )


def month_start(stamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(stamp.cast("date"), "month")
