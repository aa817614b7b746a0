"""Jobs over the raw readings and messages: replay groups, codecs, arrival and volume audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch.operators import passages, traffic
from speedwatch.plans import inputs
from speedwatch.sources import messages


def event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay groups with their row counts, ascending."""
    return traffic.event_batches(inputs.table(spark, tables_dir, "camera_event"))


def encode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every camera_event row as a stream message."""
    return messages.encode_event_messages(inputs.table(spark, tables_dir, "camera_event"))


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable stream messages as typed readings."""
    return messages.decode_event_messages(inputs.table(spark, tables_dir, "event_message"))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a 24-hour watermark would drop, with how far behind they were."""
    return traffic.late_readings(inputs.table(spark, tables_dir, "camera_event"))


def recover_late_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations that live detection loses because their readings came too late."""
    return traffic.recover_late_violations(
        inputs.table(spark, tables_dir, "camera_event"), inputs.cameras(spark, tables_dir)
    )


def camera_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, speeding share and mean speed per camera and hour of the week."""
    return traffic.camera_hourly_profile(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir))


def approx_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate spot-speed percentiles per camera and day."""
    return traffic.approx_speed_percentiles(inputs.readings(spark, tables_dir))


def approx_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct plates per camera and day."""
    return traffic.approx_distinct_plates(inputs.readings(spark, tables_dir))


def cloned_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates read at two places sooner than any car could drive between them."""
    return passages.cloned_plates(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir))


def missed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many passing vehicles each camera missed, per day."""
    return passages.missed_passages(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir))
