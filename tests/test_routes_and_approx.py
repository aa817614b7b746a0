"""Route chaining against brute force, and approximate aggregates within their bounds."""

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from speedwatch.operators import detection as det
from speedwatch.operators import routes, traffic
from speedwatch.plans import inputs
from speedwatch.session import checkpoint_root
from tests.helpers import data_dir


def _brute_routes(readings, segments, gap):
    nxt = {s.camera_id_start: s.camera_id_end for s in segments}
    known = set(nxt) | set(nxt.values())
    rs = [r for r in readings if r.car_plate is not None and r.camera_id in known]
    links = {}
    for x in rs:
        for y in rs:
            if (x.car_plate == y.car_plate and nxt.get(x.camera_id) == y.camera_id
                    and x.timestamp < y.timestamp <= x.timestamp + gap):
                links.setdefault(x.event_id, []).append(y)
    has_in = {y.event_id for ys in links.values() for y in ys}
    by_id = {r.event_id: r for r in rs}
    out = set()

    def walk(path):
        last = path[-1]
        if last.event_id not in links:
            if len(path) >= 2:
                out.add(tuple(p.event_id for p in path))
            return
        for y in links[last.event_id]:
            walk(path + [y])

    for eid in links:
        if eid not in has_in:
            walk([by_id[eid]])
    return out


def test_route_journeys_match_brute_force(spark):
    tables = data_dir("sf0.001")
    readings = inputs.readings(spark, tables)
    cams = inputs.cameras(spark, tables)
    got = {tuple(r.event_ids) for r in routes.route_journeys(spark, readings, cams).collect()}
    expected = _brute_routes(readings.collect(), det.camera_segments(cams).collect(), dt.timedelta(minutes=10))
    assert got == expected and got


def test_route_branches_give_several_rows(spark):
    # Made-up readings for the test: two readings at camera 2 both follow one at camera 1.
    t = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [("r1", "P 1", 1, t, 100.0), ("r2", "P 1", 2, t + dt.timedelta(seconds=30), 120.0),
            ("r3", "P 1", 2, t + dt.timedelta(seconds=40), None), ("r4", "P 1", 3, t + dt.timedelta(seconds=70), 90.0)]
    readings = spark.createDataFrame(rows, "event_id string, car_plate string, camera_id int, timestamp timestamp, "
                                           "speed_reading double")
    cams = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 110), (2, 0.0, 0.0, 2.0, 110), (3, 0.0, 0.0, 3.0, 90)],
                                 "camera_id int, latitude double, longitude double, position double, speed_limit int")
    got = {(tuple(r.event_ids), r.readings, r.max_speed) for r in routes.route_journeys(spark, readings, cams).collect()}
    assert got == {(("r1", "r2", "r4"), 3, 120.0), (("r1", "r3", "r4"), 3, 100.0)}


def test_a_route_over_many_cameras_takes_few_rounds(spark):
    # Made-up readings for the test: P 1 passes all cameras, P 2 only some, P 3 turns round.
    t, n = dt.datetime(2026, 3, 2, 8, 0, 0), 18
    passed = {"P 1": range(1, n + 1), "P 2": [3, 4, 5, 7, 8, 17, 18], "P 3": [9, 10, 9, 10, 11]}
    rows = [(f"{plate}-{k}", plate, camera, t + dt.timedelta(minutes=k), float(camera))
            for plate, cams in passed.items() for k, camera in enumerate(cams)]
    readings = spark.createDataFrame(rows, "event_id string, car_plate string, camera_id int, timestamp timestamp, "
                                           "speed_reading double")
    cams = spark.createDataFrame([(k, 0.0, 0.0, float(k), 110) for k in range(1, n + 1)],
                                 "camera_id int, latitude double, longitude double, position double, speed_limit int")
    checkpoint_root(spark)
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    got = routes.route_journeys(spark, readings, cams).collect()
    assert len(os.listdir(folder)) - before <= 6
    expected = _brute_routes(readings.collect(), det.camera_segments(cams).collect(), dt.timedelta(minutes=10))
    assert sorted(tuple(r.event_ids) for r in got) == sorted(expected)
    whole = next(r for r in got if r.car_plate == "P 1")
    assert (whole.readings, whole.camera_id_first, whole.camera_id_last, whole.max_speed) == (n, 1, n, float(n))
    assert whole.timestamp_last - whole.timestamp_first == dt.timedelta(minutes=n - 1)


def test_approximate_aggregates_are_within_bounds(spark, sf001):
    readings = inputs.readings(spark, sf001)
    approx = {(r.camera_id, r.date): r for r in traffic.approx_distinct_plates(readings).collect()}
    exact = (
        readings.where(F.col("car_plate").isNotNull())
        .groupBy("camera_id", F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("car_plate").alias("d"))
        .collect()
    )
    for r in exact:
        a = approx[(r.camera_id, r.date)]
        assert a.readings == r.n
        assert abs(a.plates - r.d) <= 0.05 * r.d
    pct = traffic.approx_speed_percentiles(readings).collect()
    speeds = (
        readings.where(F.col("speed_reading").isNotNull())
        .groupBy("camera_id", F.to_date("timestamp").alias("date"))
        .agg(F.sort_array(F.collect_list("speed_reading")).alias("s"))
        .collect()
    )
    by_key = {(r.camera_id, r.date): r.s for r in speeds}
    for r in pct:
        s = by_key[(r.camera_id, r.date)]
        n = len(s)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in s
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
