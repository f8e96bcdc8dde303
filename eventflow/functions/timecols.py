"""Time expressions: event time, whole minutes and epoch arithmetic, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def ride_event_time() -> Column:
    """Own time of a ride event: start time for a START, end time for an END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def whole_minutes(start: str = "start_time", end: str = "end_time") -> Column:
    """Whole minutes from start to end, truncated; null when end is before start."""
    diff = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_MINUTE)).cast("bigint"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def micros_bucket(ts: Column | str, micros: int) -> Column:
    """Index of the fixed-width time bucket holding ts (for splitting long keyed orders)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(micros)).cast("bigint")
