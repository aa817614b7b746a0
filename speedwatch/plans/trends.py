"""Dashboard series jobs over the stored violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch.operators import documents as docs
from speedwatch.operators import trends
from speedwatch.plans import inputs


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.flatten_documents(inputs.table(spark, tables_dir, "violation_feed"))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.speed_points(_flat(spark, tables_dir))


def violations_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored violations per UTC minute of their start."""
    return trends.violations_per_minute(_flat(spark, tables_dir))


def latest_buckets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten newest non-empty minute buckets, oldest first."""
    return trends.latest_buckets(violations_per_minute(spark, tables_dir), n)


def count_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the retained minute counts."""
    return trends.count_summary(latest_buckets(spark, tables_dir))


def count_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute buckets marked where the count more than doubles the previous non-empty one."""
    return trends.count_spikes(violations_per_minute(spark, tables_dir))


def count_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative density of each retained bucket, floored at 0.2."""
    return trends.count_intensity(latest_buckets(spark, tables_dir))


def latest_speeds(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The last hundred speed points, in time order."""
    return trends.latest_speeds(_points(spark, tables_dir), n)


def speed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the retained speed points."""
    return trends.speed_summary(latest_speeds(spark, tables_dir))


def speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated percentiles of the retained speed points."""
    return trends.speed_percentiles(latest_speeds(spark, tables_dir))


def rolling_speed(spark: SparkSession, tables_dir: str, w: int = 10) -> DataFrame:
    """Rolling mean of the last ten speeds at every point of the series."""
    return trends.rolling_speed(_points(spark, tables_dir), w)


def speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds far above or below the mean of the ten before them."""
    return trends.speed_anomalies(_points(spark, tables_dir))


def speed_bands(spark: SparkSession, tables_dir: str, high: float = 150.0, low: float = 10.0) -> DataFrame:
    """Violation speeds counted per dashboard band."""
    flat = _flat(spark, tables_dir)
    return trends.speed_bands(flat.where(flat["measured_speed"].isNotNull()), high, low)


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row snapshot of the live dashboard."""
    return trends.trend_report(_flat(spark, tables_dir))
