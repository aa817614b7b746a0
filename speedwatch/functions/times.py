"""Time parsing and interval helpers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time text: date, then T or one space, then the clock time with an optional
# fraction, then optionally Z or +00:00. Every accepted text is read as UTC.
ISO_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_text(text: Column | str) -> Column:
    """Timestamp from a UTC time text; null for empty, malformed or impossible texts."""
    text = _col(text)
    return F.when(text.rlike(ISO_UTC_TEXT), text.try_cast("timestamp"))


def interval_micros(gap: str | dt.timedelta) -> int:
    """Length of a bound such as ``"10 minutes"`` or a ``timedelta``, in microseconds."""
    if isinstance(gap, dt.timedelta):
        return (gap.days * 86_400 + gap.seconds) * 1_000_000 + gap.microseconds
    total = 0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", gap.strip().lower())
    if not parts:
        raise ValueError(f"not an interval: {gap!r}")
    for amount, unit in parts:
        if unit not in _UNITS:
            raise ValueError(f"unknown interval unit in {gap!r}")
        total += int(round(float(amount) * _UNITS[unit]))
    return total


def interval_literal(gap: str | dt.timedelta) -> Column:
    """The bound as a Spark day-time interval, exact to the microsecond."""
    return F.expr(f"make_dt_interval(0, 0, 0, {interval_micros(gap) / 1_000_000:.6f})")
