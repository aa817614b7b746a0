"""CSV inputs with header rows, read into the same shapes as the Parquet tables.

Schemas are explicit (no inference). Header names are trimmed, since exported files can carry
spaces around them. The registration extract gets ``record_no`` from the position of each
line in its file: the scan's file path, split offset and row position within the split, in
that order, which is the file order however the file is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.toDF(*[c.strip() for c in raw.columns])


def read_cameras_csv(spark: SparkSession, path: str) -> DataFrame:
    """camera_id, latitude, longitude, position, speed_limit."""
    df = _read(spark, path)
    return df.select(
        F.col("camera_id").cast("int"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("position").cast("double"),
        F.round(F.col("speed_limit").cast("double")).cast("int").alias("speed_limit"),
    )


def read_vehicles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registration lines as text, with ``record_no`` numbering the lines in file order.

    The numbering joins a small table of per-split offsets (one row per input split), so no
    window runs over all lines. Several small files can share a task, so positions count from
    the split's own first line.
    """
    df = _read(spark, path).select(
        "car_plate", "owner_name", "owner_addr", "vehicle_type", "registration_date",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    df = df.withColumn("_split_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).checkpoint(eager=True)
    splits = df.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_split_pos").alias("_first"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(w), F.lit(0))
    offsets = splits.select("_file", "_block", (before - F.col("_first")).alias("_offset"))
    return df.join(F.broadcast(offsets), ["_file", "_block"]).select(
        "car_plate", "owner_name", "owner_addr", "vehicle_type", "registration_date",
        (F.col("_offset") + F.col("_split_pos") + 1).cast("bigint").alias("record_no"),
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Past violations, every value kept as text for the parser."""
    df = _read(spark, path)
    cols = ["violation_id", "car_plate", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end",
            "speed_reading"]
    return df.select(*[F.col(c).cast("string") for c in cols])


EVENT_CSV_SCHEMA = T.StructType(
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


def read_camera_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Camera readings; missing producer_id and sent_at columns become null."""
    from speedwatch.functions.times import parse_utc_text

    df = _read(spark, path)
    out = []
    for f in EVENT_CSV_SCHEMA.fields:
        if f.name not in df.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            out.append(parse_utc_text(F.trim(F.col(f.name))).alias(f.name))
        else:
            out.append(F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name) if f.name != "car_plate"
                       else F.col(f.name).alias(f.name))
    return df.select(*out)
