"""The violation change feed: whole daily documents as Extended JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedwatch.functions.schemas import VIOLATION_FIELDS
from speedwatch.functions.times import parse_utc_text

_DATE = T.StructType([T.StructField("$date", T.StringType())])

FEED_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("car_plate", T.StringType()),
        T.StructField("date", _DATE),
        T.StructField(
            "violations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("violation_id", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("camera_id_start", T.IntegerType()),
                        T.StructField("camera_id_end", T.IntegerType()),
                        T.StructField("timestamp_start", _DATE),
                        T.StructField("timestamp_end", _DATE),
                        T.StructField("measured_speed", T.DoubleType()),
                        T.StructField("speed_limit", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

# Extended JSON writes instants with milliseconds and a Z.
EXTENDED_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _unwrap(c):
    return parse_utc_text(c.getField("$date"))


def _parsed(feed: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("doc"), FEED_DOCUMENT_SCHEMA)
    return feed.select("offset", "published_at", doc.alias("d"))


def _elements(d):
    """The document's array with each ``$date`` unwrapped into a timestamp."""
    return F.transform(
        d.getField("violations"),
        lambda e: F.struct(
            e.getField("violation_id").alias("violation_id"),
            e.getField("type").alias("type"),
            e.getField("camera_id_start").alias("camera_id_start"),
            e.getField("camera_id_end").alias("camera_id_end"),
            _unwrap(e.getField("timestamp_start")).alias("timestamp_start"),
            _unwrap(e.getField("timestamp_end")).alias("timestamp_end"),
            e.getField("measured_speed").alias("measured_speed"),
            e.getField("speed_limit").alias("speed_limit"),
        ),
    )


def decode_documents(feed: DataFrame) -> DataFrame:
    """One row per message: offset, published_at, car_plate, date and the parsed array."""
    p = _parsed(feed)
    return p.select(
        "offset",
        "published_at",
        F.col("d.car_plate").alias("car_plate"),
        F.to_date(_unwrap(F.col("d.date"))).alias("date"),
        _elements(F.col("d")).alias("violations"),
    )


def decode_violation_feed(feed: DataFrame) -> DataFrame:
    """One row per message and embedded violation, with its index in the array."""
    docs = decode_documents(feed)
    return docs.select(
        "offset",
        "published_at",
        F.posexplode("violations").alias("position", "v"),
        "car_plate",
        "date",
    ).select(
        "offset",
        "published_at",
        F.col("position").cast("int").alias("position"),
        "car_plate",
        "date",
        *[F.col(f"v.{f}").alias(f) for f in VIOLATION_FIELDS],
    )


def _wrap_date(c):
    return F.when(c.isNotNull(), F.struct(F.date_format(c, EXTENDED_JSON_TIME_FORMAT).alias("$date")))


def encode_documents(documents: DataFrame) -> DataFrame:
    """Each document as Extended JSON, with every date and instant wrapped as ``{"$date": ...}``."""
    body = F.struct(
        F.col("car_plate").alias("car_plate"),
        _wrap_date(F.col("date").cast("timestamp")).alias("date"),
        F.transform(
            "violations",
            lambda e: F.struct(
                e.getField("violation_id").alias("violation_id"),
                e.getField("type").alias("type"),
                e.getField("camera_id_start").alias("camera_id_start"),
                e.getField("camera_id_end").alias("camera_id_end"),
                _wrap_date(e.getField("timestamp_start")).alias("timestamp_start"),
                _wrap_date(e.getField("timestamp_end")).alias("timestamp_end"),
                e.getField("measured_speed").alias("measured_speed"),
                e.getField("speed_limit").alias("speed_limit"),
            ),
        ).alias("violations"),
    )
    return documents.select(
        "car_plate", "date", F.to_json(body, {"ignoreNullFields": "false"}).alias("json")
    )
