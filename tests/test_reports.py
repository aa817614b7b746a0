"""Open-output jobs: the forecast on held-out days, and the composed map and dashboard reports."""

import datetime as dt

from pyspark.sql import functions as F

from speedwatch.operators.forecast import forecast_violation_counts
from speedwatch.plans import maps, store, trends


def test_forecast_beats_the_long_run_mean_on_held_out_days(spark, sf001):
    cut = dt.datetime(2026, 3, 22)
    every = store.union_violations(spark, sf001)
    train = every.where(F.col("timestamp_start") < F.lit(cut))
    fc = {r.d: r.forecast for r in forecast_violation_counts(train, 7).where("grain = 'day'")
          .select(F.to_date("bucket").alias("d"), "forecast").collect()}
    actual = {r.d: r.n for r in every.where(
        (F.col("timestamp_start") >= F.lit(cut)) & (F.col("timestamp_start") < F.lit(cut + dt.timedelta(days=7))))
        .groupBy(F.to_date("timestamp_start").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(actual) == 7 and set(actual) <= set(fc)
    mape = sum(abs(fc[d] - n) / n for d, n in actual.items()) / len(actual)
    days = train.select(F.to_date("timestamp_start")).distinct().count()
    naive = train.count() / days
    naive_mape = sum(abs(naive - n) / n for n in actual.values()) / len(actual)
    assert mape < 0.25 and mape < naive_mape
    hours = forecast_violation_counts(train, 7).where("grain = 'hour'")
    assert hours.count() == 7 * 24
    total_days = sum(fc.values())
    total_hours = hours.agg(F.sum("forecast")).first()[0]
    assert abs(total_days - total_hours) < 1e-6 * max(total_hours, 1.0)


def test_map_report_holds_each_layer(spark, sf001):
    report = maps.map_report(spark, sf001)
    by_layer = {r.layer: r.n for r in report.groupBy("layer").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_layer["center"] == maps.map_center(spark, sf001).count() == 1
    assert by_layer["marker"] == maps.violation_markers(spark, sf001).count()
    assert by_layer["segment"] == maps.segment_counts(spark, sf001).count()
    assert by_layer["hotspot"] == maps.camera_hotspots(spark, sf001).count()
    hot = report.where("layer = 'hotspot'").agg(F.sum("count")).first()[0]
    assert hot == by_layer["marker"]
    assert report.where("heat > 1 or heat < 0").count() == 0


def test_trend_report_agrees_with_its_parts(spark, sf001):
    r = trends.trend_report(spark, sf001).collect()
    assert len(r) == 1
    row = r[0]
    cs = trends.count_summary(spark, sf001).first()
    ss = trends.speed_summary(spark, sf001).first()
    pc = trends.speed_percentiles(spark, sf001).first()
    assert (row.min_count, row.max_count, row.last_bucket) == (cs.min_count, cs.max_count, cs.last_bucket)
    assert (row.min_speed, row.max_speed, row.last_time) == (ss.min_speed, ss.max_speed, ss.last_time)
    assert abs(row.p50 - pc.p50) < 1e-9
    assert len(row.count_series) == 10 and len(row.speed_series) == 100
    assert sum(row.bands.values()) == 100
