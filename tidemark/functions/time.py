"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Smallest 64-bit time, and the largest magnitude of milliseconds a timestamp can hold.
MIN_MS = -(2**63)
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(ts)


def ms_timestamp(ms: Column) -> Column:
    """The timestamp of epoch milliseconds, null beyond the range of timestamps."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def window_start_ms(ms: Column, size_ms: int | Column) -> Column:
    """Start of the tumbling window ``[start, start + size)`` holding ``ms``.

    Starts are multiples of the size, also for negative times (``pmod``).  The
    window holding the smallest 64-bit times starts before them; it gets the
    smallest 64-bit number as its start, which no other window has.
    """
    size = size_ms if isinstance(size_ms, Column) else F.lit(size_ms)
    start = F.coalesce(F.try_subtract(ms, F.pmod(ms, size)), F.lit(MIN_MS))
    return F.when(ms.isNotNull(), start)


def window_end(start_ms: Column, size_ms: int | Column) -> Column:
    """The end of a window as a timestamp, null beyond the range of timestamps."""
    size = size_ms if isinstance(size_ms, Column) else F.lit(size_ms)
    return ms_timestamp(F.try_add(start_ms, size))


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the hour in UTC, whatever the session time zone."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_millis(ts) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
