"""Lookups against a written store (see ``speedwatch.jobs``) rather than the change feed.

The flat table is partitioned by source and date, so a date range prunes folders, and
filters on ids, plates and cameras are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.operators import documents as docs
from speedwatch.operators import geo
from speedwatch.session import prepare


def stored_flat(spark: SparkSession, store: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{store}/violations")


def find_stored_violations(spark: SparkSession, store: str, **params) -> DataFrame:
    """Stored violations by id, plate, date range (inclusive), start camera or end camera."""
    return docs.find_violations(stored_flat(spark, store), **params)


def documents_of_day(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """The stored documents of one UTC day; the filter reaches the files, which hold the versions."""
    prepare(spark)
    return docs.latest_documents(spark.read.parquet(f"{store}/documents")).where(F.col("date") == F.lit(day))


def stored_map_report(spark: SparkSession, store: str, day: dt.date, hour: int | None = None) -> DataFrame:
    """The map layers for one day and hour, from the stored violations and cameras."""
    flat = stored_flat(spark, store)
    cams = spark.read.parquet(f"{store}/cameras").select(
        "camera_id", F.col("lat").alias("latitude"), F.col("long").alias("longitude"),
        F.col("pos").alias("position"), "speed_limit",
    )
    return geo.map_report(geo.violations_by_day_hour(flat, day, hour), cams)
