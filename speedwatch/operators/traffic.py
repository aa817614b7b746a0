"""Traffic and arrival audits over the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.operators.detection import detect_violations, readings_with_limit
from speedwatch.operators.dimension import bounded_broadcast
from speedwatch.operators.series import greatest_before
from speedwatch.sources.readings import camera_readings

WATERMARK_SECONDS = 24 * 3600
MINUTE_MICROS = 60_000_000


def event_batches(camera_event: DataFrame) -> DataFrame:
    """Replay groups: each batch_id with its row count, ascending."""
    return camera_event.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).orderBy("batch_id")


def with_seconds_behind(camera_event: DataFrame) -> DataFrame:
    """Every row with ``behind``: how many seconds its event time lies before the newest event time
    of all rows sent strictly earlier. Null for the rows sent first.

    The running maximum is taken per instant of sending, in blocks of a minute, so the table of
    blocks is bounded by the calendar and not by the readings.
    """
    sent = camera_event.withColumn("_sent", F.unix_micros("sent_at"))
    newest = greatest_before(sent, "_sent", "timestamp", MINUTE_MICROS).select("_sent", F.col("before").alias("_newest"))
    behind = (F.unix_micros("_newest") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return sent.join(newest, "_sent", "left").withColumn("behind", behind).drop("_sent", "_newest")


def late_readings(camera_event: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Rows whose event time is more than ``delay_seconds`` behind the newest event time of all
    rows sent strictly earlier: those a watermark of that delay would drop.
    """
    rows = camera_event.select("event_id", "camera_id", "timestamp", "sent_at")
    return with_seconds_behind(rows).where(F.col("behind") > delay_seconds)


def recover_late_violations(
    camera_event: DataFrame, cameras: DataFrame, delay_seconds: int = WATERMARK_SECONDS, **detection
) -> DataFrame:
    """Violations that are found only if late readings count too.

    Only plates with a late reading can have any, so detection with and without the late rows runs
    over those plates alone. Copies of a reading are reduced first, since they may differ in arrival.
    """
    rows = with_seconds_behind(camera_event)
    late = F.coalesce(F.col("behind") > delay_seconds, F.lit(False))
    late_ids = rows.where(late).select("event_id").distinct()
    plates = camera_event.join(late_ids, "event_id", "left_semi").select("car_plate").distinct()

    def found(events: DataFrame) -> DataFrame:
        return detect_violations(camera_readings(events).join(plates, "car_plate", "left_semi"), cameras, **detection)

    return found(camera_event).subtract(found(rows.where(~late)))


def camera_hourly_profile(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Readings, speeding share and mean speed per known camera and UTC hour of the week.

    Hour 0 is Monday from midnight to one. Readings without a speed count as readings only; where
    no reading has one, share and mean are null.
    """
    known = readings_with_limit(readings, cameras).join(
        bounded_broadcast(cameras.select("camera_id")), "camera_id", "left_semi"
    )
    hour_of_week = F.weekday("timestamp") * 24 + F.hour("timestamp")
    return known.groupBy("camera_id", hour_of_week.cast("int").alias("hour_of_week")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.try_divide(F.count_if("speed_flag_instant"), F.count("speed_reading")).alias("speeding_share"),
        F.avg("speed_reading").alias("mean_speed"),
    )


def approx_speed_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile spot speed per camera and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    camera-day of any size costs bounded memory; rank error is about 1 / ``accuracy``.
    """
    p = F.percentile_approx("speed_reading", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("speed_reading").isNotNull())
        .groupBy("camera_id", F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
        .select("camera_id", "date", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                F.col("p")[2].alias("p99"))
    )


def approx_distinct_plates(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reading count and HyperLogLog++ estimate of distinct plates per camera and day."""
    return (
        readings.where(F.col("car_plate").isNotNull())
        .groupBy("camera_id", F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("car_plate", rsd).alias("plates"))
    )
