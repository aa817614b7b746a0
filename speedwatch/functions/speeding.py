"""The speeding predicate used for spot and average speeds alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def over_limit(speed: Column | str, limit: Column | str) -> Column:
    """True when the speed is strictly above the limit; false when either is unknown.

    NaN speeds must be turned into nulls before this test, since Spark orders NaN above
    every number.
    """
    speed = F.col(speed) if isinstance(speed, str) else speed
    limit = F.col(limit) if isinstance(limit, str) else limit
    return F.coalesce(speed > limit, F.lit(False))


def nan_to_null(speed: Column | str) -> Column:
    speed = F.col(speed) if isinstance(speed, str) else speed
    return F.when(~F.isnan(speed), speed)
