"""Camera readings and the camera dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.functions.speeding import nan_to_null

READING_COLUMNS = [
    "event_id",
    "batch_id",
    "car_plate",
    "camera_id",
    "timestamp",
    "speed_reading",
    "producer_id",
    "sent_at",
]


def camera_readings(camera_event: DataFrame) -> DataFrame:
    """One typed reading per event_id: the copy that arrived first counts.

    Repeats and retries of a reading share its event_id and differ only in arrival time or
    sender, so the row with the earliest ``sent_at`` is kept (any one of several equal ones).
    A NaN speed becomes null; everything else is kept as read, including unknown cameras,
    null plates and implausible speeds. The ``min`` aggregates partially on each partition
    before the shuffle by event_id.
    """
    fields = [c for c in READING_COLUMNS if c not in ("event_id", "sent_at")]
    # The least (sent_at, fields...) struct: ties on sent_at are broken by the other fields,
    # nulls first, so re-runs pick the same copy.
    first = F.min(F.struct("sent_at", *fields)).alias("r")
    return (
        camera_event.select(*READING_COLUMNS)
        .groupBy("event_id")
        .agg(first)
        .select(
            "event_id",
            F.col("r.batch_id").cast("int").alias("batch_id"),
            F.col("r.car_plate").alias("car_plate"),
            F.col("r.camera_id").cast("int").alias("camera_id"),
            F.col("r.timestamp").cast("timestamp").alias("timestamp"),
            nan_to_null(F.col("r.speed_reading").cast("double")).alias("speed_reading"),
            F.col("r.producer_id").alias("producer_id"),
            F.col("r.sent_at").cast("timestamp").alias("sent_at"),
        )
    )


def stored_cameras(camera: DataFrame) -> DataFrame:
    """The camera dimension in stored form: ``lat``, ``long`` and ``pos`` for the location."""
    return camera.select(
        F.col("camera_id").cast("int").alias("camera_id"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("long"),
        F.col("position").cast("double").alias("pos"),
        F.col("speed_limit").cast("int").alias("speed_limit"),
    )
