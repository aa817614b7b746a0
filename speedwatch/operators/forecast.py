"""Violation count forecasts from the hourly history.

Seasonal model: the level is the count of the last ``level_days`` days (a whole number of
weeks, so it holds every hour of the week once), and the shape is each hour-of-week's share of
all violations in the history. An hourly forecast is the weekly level times that hour's share,
scaled to the level window's length; daily forecasts sum the hours. Everything is a grouped
aggregate over hourly counts, at most 168 rows per observed week whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_DAYS = 7


def _hour_of_week(c):
    return (F.dayofweek(c) - 1) * 24 + F.hour(c)


def forecast_violation_counts(violations: DataFrame, horizon_days: int = 7, level_days: int = LEVEL_DAYS) -> DataFrame:
    """Forecast hourly and daily violation counts for ``horizon_days`` after the last observed hour.

    Columns: grain ('hour' or 'day'), bucket, forecast, mean_speed (the hour-of-week mean of
    measured speeds, for 'hour' rows) and basis_weeks, the weeks of history behind the shape.
    """
    hourly = (
        violations.where(F.col("timestamp_start").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp_start").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("measured_speed").alias("speed"))
    )
    # The span is one row; it is attached by an equi-join on a constant key.
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).withColumn("_k", F.lit(1))
    profile = hourly.withColumn("_k", F.lit(1)).join(F.broadcast(span), "_k").drop("_k")
    in_level = F.col("hour") > F.col("last") - F.make_dt_interval(F.lit(level_days))
    stats = profile.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(in_level, F.col("n"))).alias("level"),
        F.first("first").alias("first"),
        F.first("last").alias("last"),
    ).select(
        "last",
        "total",
        (F.coalesce(F.col("level"), F.lit(0)) * F.lit(7.0 / level_days)).alias("weekly_level"),
        F.greatest(F.lit(1.0), (F.unix_seconds("last") - F.unix_seconds("first")) / F.lit(7 * 86400.0)).alias("weeks"),
    )
    shape = profile.groupBy(_hour_of_week(F.col("hour")).alias("how")).agg(
        F.sum("n").alias("n"), F.avg("speed").alias("mean_speed")
    )
    future = stats.select(
        "total", "weekly_level", "weeks",
        F.explode(
            F.sequence(
                F.col("last") + F.expr("INTERVAL 1 HOUR"),
                F.col("last") + F.make_dt_interval(F.lit(0), F.lit(horizon_days * 24)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("bucket"),
    ).withColumn("how", _hour_of_week(F.col("bucket")))
    hours = future.join(F.broadcast(shape), "how", "left").select(
        F.lit("hour").alias("grain"),
        "bucket",
        (F.col("weekly_level") * F.coalesce(F.col("n"), F.lit(0)) / F.col("total")).alias("forecast"),
        "mean_speed",
        F.col("weeks").alias("basis_weeks"),
    )
    days = hours.groupBy(F.date_trunc("day", "bucket").alias("bucket")).agg(
        F.sum("forecast").alias("forecast"), F.first("basis_weeks").alias("basis_weeks")
    ).select(F.lit("day").alias("grain"), "bucket", "forecast", F.lit(None).cast("double").alias("mean_speed"),
             "basis_weeks")
    return hours.unionByName(days)
