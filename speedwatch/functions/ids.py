"""Deterministic violation identifiers.

A violation is identified by its content, so detecting it again (a replayed micro-batch, a
re-run job, another journey holding the same reading) gives the same id, and any difference
in content gives another. The text hashed is built from integers (epoch microseconds, speed
in millionths and what remains of it), so it does not depend on how timestamps or doubles are
printed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "~"


def _part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_MARK))


def _speed_part(speed: Column) -> Column:
    """The speed in millionths, then its distance from them in units of 1e-18 if there is one.

    Speeds too large for that, and infinite ones, are named by their text.
    """
    millionths = F.round(speed * F.lit(1_000_000.0))
    rest = F.round((speed - millionths / F.lit(1_000_000.0)) * F.lit(1e18)).try_cast("bigint")
    text = F.concat_ws("+", millionths.try_cast("bigint").cast("string"), F.when(rest != 0, rest.cast("string")))
    return F.when(F.abs(speed) < F.lit(9e12), text).otherwise(speed.cast("string"))


def violation_id(
    car_plate: Column,
    vtype: Column,
    camera_id_start: Column,
    camera_id_end: Column,
    timestamp_start: Column,
    timestamp_end: Column,
    measured_speed: Column,
) -> Column:
    """First 32 hex digits of the SHA-256 of the violation's content.

    The plate comes last, so separators inside it cannot make two contents collide, and a
    null plate is left out altogether (``concat_ws`` skips it), so it differs from every text.
    """
    parts = [
        _part(vtype),
        _part(camera_id_start),
        _part(camera_id_end),
        _part(F.unix_micros(timestamp_start)),
        _part(F.unix_micros(timestamp_end)),
        _part(_speed_part(measured_speed)),
        car_plate.cast("string"),
    ]
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)
