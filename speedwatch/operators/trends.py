"""Count and speed series of the stored violations, as the live dashboard shows them.

Counts are per UTC minute of the start time. The speed series is every violation with a
start time and a speed, in the order (timestamp_start, violation_id, car_plate). Look-back
windows over the whole series run blockwise (see ``series``), never in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.operators.series import over_lookback, with_series_index

SERIES_ORDER = ["timestamp_start", "violation_id", "car_plate"]


def _series_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in SERIES_ORDER]


def violations_per_minute(flat: DataFrame) -> DataFrame:
    """Violations per UTC minute of their start; empty minutes have no row."""
    return (
        flat.where(F.col("timestamp_start").isNotNull())
        .groupBy(F.date_trunc("minute", "timestamp_start").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def latest_buckets(per_minute: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest non-empty buckets, numbered 1 (oldest kept) to n (newest).

    A distributed top-n: each partition keeps its own n newest before the final merge.
    """
    top = per_minute.orderBy(F.col("bucket").desc()).limit(n)
    w = Window.orderBy("bucket")
    return top.select("bucket", "violations", F.row_number().over(w).cast("int").alias("position"))


def count_summary(retained: DataFrame) -> DataFrame:
    """Least, greatest and mean count, the earliest bucket of each extreme, and the last bucket."""
    return retained.agg(
        F.min("violations").alias("min_count"),
        F.min_by("bucket", F.struct("violations", "bucket")).alias("min_bucket"),
        F.max("violations").alias("max_count"),
        F.min_by("bucket", F.struct((-F.col("violations")).alias("n"), "bucket")).alias("max_bucket"),
        F.avg("violations").alias("mean_count"),
        F.max("bucket").alias("last_bucket"),
        F.max_by("violations", "bucket").alias("last_count"),
    ).where(F.col("last_bucket").isNotNull())


def count_spikes(per_minute: DataFrame) -> DataFrame:
    """Each bucket with the previous non-empty bucket's count and whether it more than doubled."""
    indexed = with_series_index(per_minute, [F.col("bucket").asc()])
    prev = over_lookback(indexed, 1, lambda w: {"previous_violations": F.lag("violations", 1).over(w)})
    spike = F.coalesce(
        (F.col("violations") > F.lit(2) * F.col("previous_violations")) & (F.col("previous_violations") > 0),
        F.lit(False),
    )
    return prev.select("bucket", "violations", "previous_violations", spike.alias("spike"))


def minutes_by_source(violations: DataFrame, past: DataFrame) -> DataFrame:
    """Violations per minute of their start, split into past and live ones, with the spikes of their sum.

    ``past`` holds the past violations, of which only the ids matter.
    """
    known = past.select("violation_id", F.lit(1).alias("historic")).distinct()
    counts = (
        violations.where("timestamp_start is not null").join(known, "violation_id", "left")
        .groupBy(F.date_trunc("minute", "timestamp_start").alias("bucket"))
        .agg(F.count("historic").alias("historic"), F.count("*").alias("violations"))
    )
    spikes = count_spikes(counts.select("bucket", "violations"))
    return counts.drop("violations").join(spikes, "bucket").select(
        "bucket", "historic", (F.col("violations") - F.col("historic")).alias("live"), "violations", "previous_violations", "spike"
    )


def count_intensity(retained: DataFrame) -> DataFrame:
    """Each retained bucket's count relative to the busiest one, never below 0.2.

    The retained table holds at most n rows, so its global maximum is a tiny aggregate.
    """
    w = Window.partitionBy()
    return retained.select(
        "bucket", "violations",
        F.greatest(F.lit(0.2), F.col("violations") / F.max("violations").over(w)).alias("intensity"),
    )


def speed_points(flat: DataFrame) -> DataFrame:
    """Violations with a start time and a speed: the points of the speed series."""
    return flat.where(F.col("timestamp_start").isNotNull() & F.col("measured_speed").isNotNull()).select(
        "timestamp_start", "violation_id", "car_plate", "measured_speed"
    )


def latest_speeds(points: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` points of the series, numbered 1 (oldest kept) to n, in time order."""
    desc = [F.col(c).desc_nulls_last() for c in SERIES_ORDER]
    top = points.orderBy(*desc).limit(n)
    w = Window.orderBy(*_series_order())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *points.columns)


def speed_summary(retained: DataFrame) -> DataFrame:
    """Least, greatest and mean speed, the earliest time of each extreme, and the last point."""
    return retained.agg(
        F.min("measured_speed").alias("min_speed"),
        F.min_by("timestamp_start", F.struct("measured_speed", "timestamp_start")).alias("min_time"),
        F.max("measured_speed").alias("max_speed"),
        F.min_by("timestamp_start", F.struct((-F.col("measured_speed")).alias("s"), "timestamp_start")).alias(
            "max_time"
        ),
        F.avg("measured_speed").alias("mean_speed"),
        F.max_by("timestamp_start", "position").alias("last_time"),
        F.max_by("measured_speed", "position").alias("last_speed"),
    ).where(F.col("last_time").isNotNull())


def speed_percentiles(retained: DataFrame) -> DataFrame:
    """Exact 50th, 75th and 90th percentiles with linear interpolation between ranks."""
    p = F.percentile("measured_speed", F.array(F.lit(0.5), F.lit(0.75), F.lit(0.9)))
    return (
        retained.agg(p.alias("p"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.col("p")[0].alias("p50"), F.col("p")[1].alias("p75"), F.col("p")[2].alias("p90"))
    )


def _indexed_points(points: DataFrame) -> DataFrame:
    return with_series_index(points, _series_order())


def rolling_speed(points: DataFrame, w: int = 10) -> DataFrame:
    """Mean speed of each point and up to ``w - 1`` points before it, over the whole series."""
    out = over_lookback(
        _indexed_points(points),
        w - 1,
        lambda win: {"rolling_mean": F.avg("measured_speed").over(win.rowsBetween(-(w - 1), 0))},
    )
    return out.select(*points.columns, "rolling_mean")


def _previous_mean(points: DataFrame, w: int) -> DataFrame:
    return over_lookback(
        _indexed_points(points),
        w,
        lambda win: {
            "rolling_mean": F.avg("measured_speed").over(win.rowsBetween(-(w - 1), 0)),
            "previous_mean": F.avg("measured_speed").over(win.rowsBetween(-w, -1)),
        },
    ).withColumn("previous_mean", F.when(F.col("_idx") >= w, F.col("previous_mean")))


def _anomaly(spike: float, drop: float) -> Column:
    pm = F.col("previous_mean")
    return (
        F.when(F.col("measured_speed") > F.lit(spike) * pm, F.lit("spike"))
        .when(F.col("measured_speed") < F.lit(drop) * pm, F.lit("drop"))
    )


def speed_anomalies(points: DataFrame, w: int = 10, spike: float = 1.5, drop: float = 0.6) -> DataFrame:
    """Points more than ``spike`` times or less than ``drop`` times the mean of the ``w`` before."""
    out = _previous_mean(points, w).withColumn("anomaly", _anomaly(spike, drop))
    return out.where(F.col("anomaly").isNotNull()).select(*points.columns, "previous_mean", "anomaly")


def speed_monitor(points: DataFrame, w: int = 10, spike: float = 1.5, drop: float = 0.6) -> DataFrame:
    """Every point with its rolling mean, previous mean and anomaly label (null when none)."""
    out = _previous_mean(points, w).withColumn("anomaly", _anomaly(spike, drop))
    return out.select(*points.columns, "rolling_mean", "previous_mean", "anomaly")


def speed_bands(points: DataFrame, high: float = 150.0, low: float = 10.0) -> DataFrame:
    """Violations with a speed per band: 'high' above ``high``, 'low' below ``low``, else 'normal'."""
    band = (
        F.when(F.col("measured_speed") > high, F.lit("high"))
        .when(F.col("measured_speed") < low, F.lit("low"))
        .otherwise(F.lit("normal"))
    )
    return points.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("violations"))


def trend_report(flat: DataFrame, buckets: int = 10, points: int = 100, high: float = 150.0,
                 low: float = 10.0) -> DataFrame:
    """One-row snapshot of the live dashboard: both retained series with statistics and alerts.

    Holds the count summary, the speed summary and percentiles, the band counts over the
    retained points, the newest bucket's spike flag and the anomalies among retained points.
    """
    per_minute = violations_per_minute(flat)
    kept = latest_buckets(per_minute, buckets)
    cs = count_summary(kept)
    pts = speed_points(flat)
    ls = latest_speeds(pts, points)
    ss = speed_summary(ls)
    pc = speed_percentiles(ls)
    bands = speed_bands(ls, high, low).agg(
        F.map_from_entries(F.collect_list(F.struct("band", "violations"))).alias("bands")
    )
    # Alerts look back one bucket or ten points, so they read that many more than are retained.
    # Both series are bounded by the parameters, and so are plain ordered windows over them.
    by_bucket = Window.orderBy("bucket")
    prev = F.lag("violations").over(by_bucket)
    spikes = latest_buckets(per_minute, buckets + 1).select(
        "bucket",
        F.coalesce((F.col("violations") > 2 * prev) & (prev > 0), F.lit(False)).alias("spike"),
        F.row_number().over(Window.orderBy(F.desc("bucket"))).alias("age"),
    ).where(F.col("age") <= buckets).agg(
        F.max_by("spike", "bucket").alias("last_bucket_spike"),
        F.count_if("spike").alias("count_spikes"),
    )
    by_position = Window.orderBy("position")
    prev_mean = F.when(
        F.col("position") > 10, F.avg("measured_speed").over(by_position.rowsBetween(-10, -1))
    )
    age = F.row_number().over(Window.orderBy(F.desc("position")))
    anomalies = latest_speeds(pts, points + 10).select(
        "measured_speed", prev_mean.alias("previous_mean"), age.alias("age")
    ).where(F.col("age") <= points).withColumn("anomaly", _anomaly(1.5, 0.6)).agg(
        F.count_if(F.col("anomaly") == "spike").alias("speed_spikes"),
        F.count_if(F.col("anomaly") == "drop").alias("speed_drops"),
    )
    series = kept.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "violations"))).alias("count_series")
    )
    speeds = ls.agg(F.sort_array(F.collect_list(F.struct("position", "timestamp_start", "measured_speed"))).alias(
        "speed_series"
    ))
    parts = [cs, ss, pc, bands, spikes, anomalies, series, speeds]
    out = parts[0].withColumn("_k", F.lit(1))
    for p in parts[1:]:
        out = out.join(p.withColumn("_k", F.lit(1)), "_k", "full_outer")
    return out.drop("_k")
