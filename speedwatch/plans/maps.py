"""Map jobs for one day and optional hour of the stored violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from speedwatch.operators import documents as docs
from speedwatch.operators import geo
from speedwatch.plans import inputs

DEFAULT_DAY = dt.date(2026, 3, 15)


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.flatten_documents(inputs.table(spark, tables_dir, "violation_feed"))


def violations_by_day_hour(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """Violations filed under one day, optionally starting in one UTC hour."""
    return geo.violations_by_day_hour(_flat(spark, tables_dir), day, hour)


def attributed_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored violation placed at one known camera and time."""
    return geo.attributed_violations(_flat(spark, tables_dir), inputs.cameras(spark, tables_dir))


def violation_markers(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """One map marker per violation of the day and hour."""
    return geo.violation_markers(violations_by_day_hour(spark, tables_dir, day, hour), inputs.cameras(spark, tables_dir))


def segment_counts(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """Average-speed violations per directed camera pair of the day and hour."""
    return geo.segment_counts(violations_by_day_hour(spark, tables_dir, day, hour), inputs.cameras(spark, tables_dir))


def camera_hotspots(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """Violations per attributed camera of the day and hour, largest first."""
    return geo.camera_hotspots(violations_by_day_hour(spark, tables_dir, day, hour), inputs.cameras(spark, tables_dir))


def map_center(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """Mean position of the distinct known start cameras of the day's violations."""
    return geo.map_center(violations_by_day_hour(spark, tables_dir, day, hour), inputs.cameras(spark, tables_dir))


def map_report(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, hour: int | None = None
) -> DataFrame:
    """All map layers for the day and hour as one long table."""
    return geo.map_report(violations_by_day_hour(spark, tables_dir, day, hour), inputs.cameras(spark, tables_dir))


def threshold_hotspots(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Cameras whose violations in one UTC hour exceed the threshold."""
    return geo.threshold_hotspots(attributed_violations(spark, tables_dir), threshold)


def emerging_hotspots(spark: SparkSession, tables_dir: str, min_hours: int = 3) -> DataFrame:
    """Cameras whose violations grow hour after hour."""
    return geo.emerging_hotspots(_flat(spark, tables_dir), inputs.cameras(spark, tables_dir), min_hours)
