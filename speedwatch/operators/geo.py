"""Map tables for one day and optional hour: markers, segments, hotspots and the centre."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.operators.dimension import bounded_broadcast

HEAT_SCALE = 200.0


def violations_by_day_hour(flat: DataFrame, day: dt.date, hour: int | None = None) -> DataFrame:
    """Stored violations filed under ``day``, optionally starting in UTC ``hour`` of any day."""
    out = flat.where(F.col("date") == F.lit(day))
    if hour is not None:
        out = out.where(F.hour("timestamp_start") == F.lit(hour))
    return out


def _attributed_camera() -> Column:
    return F.when(F.col("type") == "instantaneous", F.col("camera_id_start")).otherwise(F.col("camera_id_end"))


def _attributed_time() -> Column:
    return F.when(F.col("type") == "instantaneous", F.col("timestamp_start")).otherwise(F.col("timestamp_end"))


def attributed_violations(flat: DataFrame, cameras: DataFrame) -> DataFrame:
    """Each violation at one known camera and time: the start for spot violations, else the end."""
    located = bounded_broadcast(cameras.select("camera_id", "latitude", "longitude"))
    return (
        flat.withColumn("camera_id", _attributed_camera())
        .withColumn("time", _attributed_time())
        .join(located, "camera_id", "inner")
        .select("car_plate", "date", "violation_id", "type", "camera_id", "time", "measured_speed",
                "latitude", "longitude")
    )


def violation_markers(flat_day: DataFrame, cameras: DataFrame) -> DataFrame:
    """One marker per violation: position, camera, plate, type, clock time and speed."""
    a = attributed_violations(flat_day, cameras)
    return a.select(
        "camera_id", "latitude", "longitude", "car_plate", "type",
        F.date_format("time", "HH:mm:ss").alias("time_text"), "measured_speed",
    )


def _heat(count: Column) -> Column:
    return F.least(count / F.lit(HEAT_SCALE), F.lit(1.0))


def segment_counts(flat_day: DataFrame, cameras: DataFrame) -> DataFrame:
    """Average-speed violations per directed camera pair, with both ends' coordinates."""
    cams = bounded_broadcast(cameras.select("camera_id", "latitude", "longitude"))
    counts = (
        flat_day.where(
            (F.col("type") == "average") & F.col("camera_id_start").isNotNull() & F.col("camera_id_end").isNotNull()
        )
        .groupBy("camera_id_start", "camera_id_end")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    s = cams.select(F.col("camera_id").alias("camera_id_start"), F.col("latitude").alias("lat_start"),
                    F.col("longitude").alias("long_start"))
    e = cams.select(F.col("camera_id").alias("camera_id_end"), F.col("latitude").alias("lat_end"),
                    F.col("longitude").alias("long_end"))
    return (
        counts.join(s, "camera_id_start", "inner")
        .join(e, "camera_id_end", "inner")
        .select("camera_id_start", "camera_id_end", "violations", "lat_start", "long_start", "lat_end",
                "long_end", _heat(F.col("violations")).alias("heat"))
    )


def camera_hotspots(flat_day: DataFrame, cameras: DataFrame) -> DataFrame:
    """Violations per attributed known camera, largest first, with radius and heat.

    The ranking runs over at most one row per camera, a dimension-sized table.
    """
    from pyspark.sql import Window

    located = bounded_broadcast(cameras.select("camera_id", "latitude", "longitude"))
    counts = (
        flat_day.select(_attributed_camera().alias("camera_id"))
        .join(located.select("camera_id"), "camera_id", "left_semi")
        .groupBy("camera_id")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    w = Window.orderBy(F.col("total").desc(), F.col("camera_id").asc())
    return counts.join(located, "camera_id").select(
        "camera_id", "latitude", "longitude", "total",
        (F.lit(4.0) + F.sqrt("total")).alias("radius"),
        _heat(F.col("total")).alias("heat"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def map_center(flat_day: DataFrame, cameras: DataFrame) -> DataFrame:
    """Plain mean position of the distinct known start cameras; no row when there are none."""
    located = bounded_broadcast(cameras.select("camera_id", "latitude", "longitude"))
    starts = flat_day.select(F.col("camera_id_start").alias("camera_id")).distinct()
    used = located.join(starts, "camera_id", "left_semi")
    return (
        used.agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("long"),
                 F.count(F.lit(1)).alias("cameras"))
        .where(F.col("cameras") > 0)
    )


def map_report(flat_day: DataFrame, cameras: DataFrame) -> DataFrame:
    """All four map layers as one long table, one row per drawn element, tagged by ``layer``.

    Layers: ``center`` (one row), ``marker`` per violation, ``segment`` per camera pair and
    ``hotspot`` per camera; counts are scaled over 0 to 200 into ``heat``.
    """
    cols = {
        "layer": "string", "camera_id": "int", "camera_id_end": "int", "lat": "double", "long": "double",
        "lat_end": "double", "long_end": "double", "car_plate": "string", "type": "string",
        "time_text": "string", "measured_speed": "double", "count": "bigint", "radius": "double",
        "heat": "double", "rank": "int",
    }

    def shape(df: DataFrame, layer: str, **exprs: Column) -> DataFrame:
        return df.select(
            *[
                (exprs[c] if c in exprs else F.lit(layer) if c == "layer" else F.lit(None)).cast(t).alias(c)
                for c, t in cols.items()
            ]
        )

    c = map_center(flat_day, cameras)
    m = violation_markers(flat_day, cameras)
    s = segment_counts(flat_day, cameras)
    h = camera_hotspots(flat_day, cameras)
    return (
        shape(c, "center", lat=F.col("lat"), long=F.col("long"), count=F.col("cameras"))
        .unionByName(
            shape(m, "marker", camera_id=F.col("camera_id"), lat=F.col("latitude"), long=F.col("longitude"),
                  car_plate=F.col("car_plate"), type=F.col("type"), time_text=F.col("time_text"),
                  measured_speed=F.col("measured_speed"))
        )
        .unionByName(
            shape(s, "segment", camera_id=F.col("camera_id_start"), camera_id_end=F.col("camera_id_end"),
                  lat=F.col("lat_start"), long=F.col("long_start"), lat_end=F.col("lat_end"),
                  long_end=F.col("long_end"), count=F.col("violations"), heat=F.col("heat"))
        )
        .unionByName(
            shape(h, "hotspot", camera_id=F.col("camera_id"), lat=F.col("latitude"), long=F.col("longitude"),
                  count=F.col("total"), radius=F.col("radius"), heat=F.col("heat"), rank=F.col("rank"))
        )
    )


def threshold_hotspots(attributed: DataFrame, threshold: int = 2) -> DataFrame:
    """Cameras whose violations in one UTC hour are strictly more than ``threshold``."""
    return (
        attributed.where(F.col("time").isNotNull())
        .groupBy("camera_id", F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > threshold)
    )


def emerging_hotspots(flat: DataFrame, cameras: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` successive hours in which a camera's violations keep growing.

    An hour without violations, or with no more than the hour before, ends a run. Violations are counted
    per camera and hour first, so a camera's series is bounded by the calendar.
    """
    hours = (
        attributed_violations(flat, cameras)
        .where(F.col("time").isNotNull())
        .groupBy("camera_id", F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    series = Window.partitionBy("camera_id").orderBy("hour")
    follows = F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(series)) == 3600
    grows = F.coalesce(follows & (F.col("violations") > F.lag("violations").over(series)), F.lit(False))
    return (
        hours.withColumn("starts", (~grows).cast("int"))
        .withColumn("run", F.sum("starts").over(series))
        .groupBy("camera_id", "run")
        .agg(
            F.min("hour").alias("hour_first"),
            F.max("hour").alias("hour_last"),
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.min("violations").alias("violations_first"),
            F.max("violations").alias("violations_last"),
        )
        .where(F.col("hours") >= min_hours)
        .drop("run")
    )
