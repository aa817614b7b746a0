"""Schemas of the records the jobs exchange."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight fields of an embedded violation, in stored order.
VIOLATION_FIELDS = [
    "violation_id",
    "type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "measured_speed",
    "speed_limit",
]

VIOLATION_STRUCT = T.StructType(
    [
        T.StructField("violation_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("camera_id_start", T.IntegerType()),
        T.StructField("camera_id_end", T.IntegerType()),
        T.StructField("timestamp_start", T.TimestampType()),
        T.StructField("timestamp_end", T.TimestampType()),
        T.StructField("measured_speed", T.DoubleType()),
        T.StructField("speed_limit", T.IntegerType()),
    ]
)

# Columns of the flat violation table, the system of record.
FLAT_VIOLATION_COLUMNS = [
    "violation_id",
    "car_plate",
    "type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "measured_speed",
    "speed_limit",
    "date",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("car_plate", T.StringType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("speed_reading", T.DoubleType()),
        T.StructField("producer_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def violation_struct(prefix: str = "") -> Column:
    """The embedded violation struct built from flat columns (optionally prefixed)."""
    return F.struct(
        F.col(f"{prefix}violation_id").cast("string").alias("violation_id"),
        F.col(f"{prefix}type").cast("string").alias("type"),
        F.col(f"{prefix}camera_id_start").cast("int").alias("camera_id_start"),
        F.col(f"{prefix}camera_id_end").cast("int").alias("camera_id_end"),
        F.col(f"{prefix}timestamp_start").cast("timestamp").alias("timestamp_start"),
        F.col(f"{prefix}timestamp_end").cast("timestamp").alias("timestamp_end"),
        F.col(f"{prefix}measured_speed").cast("double").alias("measured_speed"),
        F.col(f"{prefix}speed_limit").cast("int").alias("speed_limit"),
    )
