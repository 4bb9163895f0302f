"""Time arithmetic on microsecond instants.

Window assignment is integer arithmetic on ``unix_micros``: one bucket per
row, no time-zone dependence, and it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
WINDOW = "30 seconds"


def duration_micros(duration: str | int | float) -> int:
    """'30 seconds', '5 s', '10 minutes', '1 hour' or a number of seconds -> microseconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * MICROS_PER_SECOND))
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower()
    unit = unit if unit == "ms" else unit.rstrip("s") or "second"
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "ms": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "m": 60 * MICROS_PER_SECOND,
        "min": 60 * MICROS_PER_SECOND,
        "hour": 3600 * MICROS_PER_SECOND,
        "h": 3600 * MICROS_PER_SECOND,
    }[unit]
    return int(round(float(amount) * scale))


def floor_to(ts: Column, size_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_micros`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_micros)))


def window_start(ts: Column, size: str | int = WINDOW) -> Column:
    """Start of the epoch-aligned window of ``size`` holding ``ts``."""
    return floor_to(ts, duration_micros(size))


def plus_micros(ts: Column, micros: int | Column) -> Column:
    """``ts`` shifted by a number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def truncate_ms(ts: Column) -> Column:
    """``ts`` truncated to the millisecond."""
    return floor_to(ts, MICROS_PER_MS)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds, truncated (floor) like ``Instant.toEpochMilli``."""
    return F.unix_millis(ts)


def lag_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (F.signum(diff) * F.floor(F.abs(diff) / MICROS_PER_MS)).cast("long")
