"""Hand-built cases for the dashboard series, map tables and registry loads."""

import datetime as dt

from pyspark.sql import functions as F

from speedwatch.operators import geo, registry, trends
from speedwatch.sources.registry import parsed_history

T0 = dt.datetime(2026, 3, 15, 8, 0, 0)


def _points(spark, speeds):
    rows = [(T0 + dt.timedelta(seconds=i), f"v{i:03d}", "P 1", s) for i, s in enumerate(speeds)]
    return spark.createDataFrame(rows, "timestamp_start timestamp, violation_id string, car_plate string, "
                                       "measured_speed double")


def test_spike_and_drop_thresholds_are_strict(spark):
    for last, expected in ((151.0, "spike"), (150.0, None), (59.0, "drop"), (60.0, None)):
        out = trends.speed_anomalies(_points(spark, [100.0] * 10 + [last])).collect()
        assert [r.anomaly for r in out] == ([expected] if expected else []), last


def test_rolling_mean_averages_fewer_points_at_the_start(spark):
    out = trends.rolling_speed(_points(spark, [10.0, 20.0, 30.0] + [40.0] * 10)).orderBy("timestamp_start").collect()
    assert [round(r.rolling_mean, 6) for r in out[:3]] == [10.0, 15.0, 20.0]
    assert round(out[-1].rolling_mean, 6) == 40.0


def test_count_spike_compares_with_the_previous_non_empty_bucket(spark):
    rows = [(T0, 2), (T0 + dt.timedelta(minutes=5), 4), (T0 + dt.timedelta(minutes=6), 9)]
    per_minute = spark.createDataFrame(rows, "bucket timestamp, violations long")
    out = trends.count_spikes(per_minute).orderBy("bucket").collect()
    assert [r.spike for r in out] == [False, False, True]
    assert [r.previous_violations for r in out] == [None, 2, 4]


def test_latest_buckets_keep_ten_non_empty_minutes(spark):
    minutes = [0, 1, 3, 4, 7, 9, 10, 15, 16, 20, 22, 30]
    per_minute = spark.createDataFrame([(T0 + dt.timedelta(minutes=m), 1) for m in minutes],
                                       "bucket timestamp, violations long")
    kept = trends.latest_buckets(per_minute).orderBy("position").collect()
    assert [r.bucket for r in kept] == [T0 + dt.timedelta(minutes=m) for m in minutes[2:]]
    assert [r.position for r in kept] == list(range(1, 11))
    intensity = trends.count_intensity(trends.latest_buckets(per_minute)).collect()
    assert all(r.intensity == 1.0 for r in intensity)


def test_map_centre_weighs_each_camera_once(spark):
    cams = spark.createDataFrame([(1, 3.0, 101.0, 1.0, 110), (2, 4.0, 103.0, 2.0, 110)],
                                 "camera_id int, latitude double, longitude double, position double, speed_limit int")
    rows = [("P", dt.date(2026, 3, 15), f"v{i}", "instantaneous", 1, None, T0, None, 120.0, 110) for i in range(9)]
    rows.append(("P", dt.date(2026, 3, 15), "w", "average", 2, 99, T0, T0, 130.0, 110))
    flat = spark.createDataFrame(rows, "car_plate string, date date, violation_id string, type string, "
                                       "camera_id_start int, camera_id_end int, timestamp_start timestamp, "
                                       "timestamp_end timestamp, measured_speed double, speed_limit int")
    c = geo.map_center(flat, cams).first()
    assert (c.lat, c.long, c.cameras) == (3.5, 102.0, 2)
    hot = geo.camera_hotspots(flat, cams).collect()
    assert [(r.camera_id, r.total, r.rank) for r in hot] == [(1, 9, 1)]
    assert geo.segment_counts(flat, cams).count() == 0


def test_registration_order_and_ties(spark):
    # Made-up registration lines for the test.
    rows = [("P 1", "A", "x", "Sedan", "2020-01-01T00:00:00Z", 1), ("P 1", "B", "x", "SUV", "2022-01-01T00:00:00", 2),
            ("P 1", "C", "x", "Coupe", "2021-01-01 00:00:00", 3), ("P 1", "D", "x", "Truck", "2022-01-01T00:00:00+00:00", 4),
            ("P 2", "E", "x", "Van", "01/02/2022", 5), ("P 2", "F", "x", None, "", 6)]
    vehicle = spark.createDataFrame(rows, "car_plate string, owner_name string, owner_addr string, "
                                          "vehicle_type string, registration_date string, record_no long")
    kept = registry.latest_vehicles(vehicle).collect()
    assert [(r.car_plate, r.owner_name) for r in kept] == [("P 1", "B")]
    changes = {r.record_no: r.change for r in registry.registration_changes(vehicle).collect()}
    assert changes == {1: "insert", 2: "update", 3: "ignored", 4: "ignored"}
    audit = registry.load_audit(vehicle).first()
    assert tuple(audit) == (6, 2, 1, 1, 2)


def test_history_rows_with_gaps(spark):
    # Made-up past violations for the test.
    rows = [("a", "P 1", " 1", "2", "", "2024-01-01T00:00:30", "120"),
            ("b", "P 1", "1", "", "2024-01-01T00:00:00Z", "", "NaN"),
            ("c", "P 1", "x", "2", "2024-01-01T00:00:00", "", "1"),
            ("d", "P 1", "1", "2", "unknown", "", "1")]
    hist = spark.createDataFrame(rows, "violation_id string, car_plate string, camera_id_start string, "
                                       "camera_id_end string, timestamp_start string, timestamp_end string, "
                                       "speed_reading string")
    reasons = {r.violation_id: r.reason for r in parsed_history(hist).collect()}
    assert reasons == {"a": "missing timestamp_start", "b": None, "c": "invalid camera_id_start",
                       "d": "invalid timestamp_start"}
    kept = registry.historic_violations(hist).collect()
    assert [(r.violation_id, r.camera_id_end, r.timestamp_end, r.measured_speed) for r in kept] == [("b", None, None, None)]
