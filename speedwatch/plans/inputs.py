"""Typed inputs shared by the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch.session import prepare
from speedwatch.sources.readings import camera_readings
from speedwatch.sources.tables import read_table


def cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "camera")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated camera readings: one per event_id."""
    prepare(spark)
    return camera_readings(read_table(spark, tables_dir, "camera_event"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)
