"""Whole-road journeys: maximal chains of one plate's readings along consecutive cameras."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speedwatch.operators.detection import DEFAULT_MAX_GAP, adjacent_pairs
from speedwatch.operators.dimension import bounded_broadcast
from speedwatch.session import checkpoint_root


def route_journeys(
    spark: SparkSession,
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """One row per maximal path of links, where a link joins a reading to one of the same
    plate at the next camera within the bound.

    The road is a row of segments, each from one camera to the next. Paths that are maximal within
    two adjoining stretches of road are joined at the reading they share at the camera between them,
    so the stretches double in length each round until one covers the road. A round shuffles only paths
    that touch such a camera, and is checkpointed to the shared checkpoint folder so that the
    plan stays shallow and survives lost executors.
    """
    checkpoint_root(spark)
    along = Window.orderBy("position", "camera_id")
    places = bounded_broadcast(cameras.select("camera_id", (F.row_number().over(along) - 1).alias("place")))
    known = readings.where(F.col("car_plate").isNotNull()).join(places.select("camera_id"), "camera_id", "left_semi")
    paths = (
        adjacent_pairs(known, cameras, max_gap)
        .join(places.withColumnRenamed("camera_id", "camera_id_x"), "camera_id_x")
        .select(
            F.array("event_id_x", "event_id_y").alias("event_ids"),
            "car_plate",
            F.col("camera_id_x").alias("camera_id_first"),
            F.col("camera_id_y").alias("camera_id_last"),
            F.col("timestamp_x").alias("timestamp_first"),
            F.col("timestamp_y").alias("timestamp_last"),
            F.greatest("speed_reading_x", "speed_reading_y").alias("max_speed"),
            F.col("place").alias("start"),
            (F.col("place") + 1).alias("end"),
        )
    )
    segments, stretch = cameras.count() - 1, 1
    while stretch < segments:
        paths = _join_stretches(paths.checkpoint(), stretch)
        stretch *= 2
    return paths.select(
        "event_ids",
        "car_plate",
        F.size("event_ids").cast("int").alias("readings"),
        "camera_id_first",
        "camera_id_last",
        "timestamp_first",
        "timestamp_last",
        "max_speed",
    )


def _join_stretches(paths: DataFrame, stretch: int) -> DataFrame:
    """Paths that are maximal within stretches of ``2 * stretch`` segments, from those within ``stretch``.

    A path that reaches the middle goes on with every path that starts at the same reading; where
    either side has no partner, the path stays as it is.
    """
    at_middle = lambda place: F.col(place) % (2 * stretch) == stretch
    before, after = paths.where(at_middle("end")).alias("a"), paths.where(at_middle("start")).alias("b")
    either = lambda first, second, column: F.coalesce(f"{first}.{column}", f"{second}.{column}").alias(column)
    rest = F.slice("b.event_ids", 2, F.size("b.event_ids"))
    joined = before.join(after, F.element_at("a.event_ids", -1) == F.element_at("b.event_ids", 1), "full_outer").select(
        F.coalesce(F.concat("a.event_ids", rest), "a.event_ids", "b.event_ids").alias("event_ids"),
        either("a", "b", "car_plate"),
        either("a", "b", "camera_id_first"),
        either("b", "a", "camera_id_last"),
        either("a", "b", "timestamp_first"),
        either("b", "a", "timestamp_last"),
        F.greatest("a.max_speed", "b.max_speed").alias("max_speed"),
        either("a", "b", "start"),
        either("b", "a", "end"),
    )
    return paths.where(~at_middle("end") & ~at_middle("start")).unionByName(joined)
