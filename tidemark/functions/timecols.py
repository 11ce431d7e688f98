"""Exact integer time arithmetic on epoch microseconds and milliseconds.

Windows are epoch-aligned and half-open ``[start, end)``. All arithmetic is
done on integers so that window edges and watermark comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000

# Largest epoch-millisecond magnitude that becomes a timestamp. Microseconds up
# to about 9.2e18 fit; the rest is room for window, gap and delay arithmetic.
MAX_TIMESTAMP_MILLIS = 9_000_000_000_000_000


def floor_div(x: Column, step: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((x - F.pmod(x, F.lit(step))) / F.lit(step)).cast("long")


def floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``x``."""
    return x - F.pmod(x, F.lit(step))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null where it cannot be held."""
    return F.when(ms.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), F.timestamp_millis(ms))


def seconds_to_timestamp(s: Column) -> Column:
    """Epoch seconds to a timestamp; null where it cannot be held."""
    limit = MAX_TIMESTAMP_MILLIS // 1000
    return F.when(s.between(-limit, limit), F.timestamp_seconds(s))


def duration_micros(seconds: float) -> int:
    return int(round(seconds * MICROS_PER_SECOND))
