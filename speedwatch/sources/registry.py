"""The vehicle registration extract and the text of past violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.functions.speeding import nan_to_null
from speedwatch.functions.times import parse_utc_text


def parsed_registrations(vehicle: DataFrame) -> DataFrame:
    """Registration lines with the parsed instant in ``registration_ts`` and a validity flag."""
    return vehicle.withColumn("registration_ts", parse_utc_text("registration_date")).withColumn(
        "valid", F.col("registration_ts").isNotNull()
    )


def _blank_to_null(name: str):
    trimmed = F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def parsed_history(violation_history: DataFrame) -> DataFrame:
    """Past average-speed violations parsed from text, with a ``reason`` for unusable rows.

    Each value is trimmed and an empty one becomes null. Camera ids must be integers, the
    start time a valid UTC time text, and a present end camera or end time must parse too.
    Rows with a reason are the quarantine; the others are violations.
    """
    v = violation_history
    text = {c: _blank_to_null(c) for c in v.columns}
    cam_start = text["camera_id_start"].try_cast("int")
    cam_end = text["camera_id_end"].try_cast("int")
    ts_start = parse_utc_text(text["timestamp_start"])
    ts_end = parse_utc_text(text["timestamp_end"])
    speed = nan_to_null(text["speed_reading"].try_cast("double"))
    reason = (
        F.when(text["timestamp_start"].isNull(), F.lit("missing timestamp_start"))
        .when(ts_start.isNull(), F.lit("invalid timestamp_start"))
        .when(cam_start.isNull(), F.lit("invalid camera_id_start"))
        .when(text["camera_id_end"].isNotNull() & cam_end.isNull(), F.lit("invalid camera_id_end"))
        .when(text["timestamp_end"].isNotNull() & ts_end.isNull(), F.lit("invalid timestamp_end"))
    )
    return v.select(
        text["violation_id"].alias("violation_id"),
        text["car_plate"].alias("car_plate"),
        cam_start.alias("camera_id_start"),
        cam_end.alias("camera_id_end"),
        ts_start.alias("timestamp_start"),
        ts_end.alias("timestamp_end"),
        speed.alias("measured_speed"),
        reason.alias("reason"),
        *[F.col(c).alias(f"raw_{c}") for c in v.columns if c != "violation_id"],
    )
