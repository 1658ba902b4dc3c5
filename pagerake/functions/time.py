"""Time arithmetic on ``timestamp_ntz`` (UTC wall time) that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json import epoch_micros_to_ntz



def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def floor_ntz(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (minute, hour, 10 minutes ...)."""
    unit = F.lit(seconds * 1_000_000)
    return epoch_micros_to_ntz(F.floor(epoch_micros(ts) / unit) * unit)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
