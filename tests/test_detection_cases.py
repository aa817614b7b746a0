"""Hand-built readings pinning the detection rules: bounds, ties, fan-out, midnight, bad speeds."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from speedwatch.operators import detection as det
from speedwatch.operators import documents as docs
from speedwatch.sources.readings import camera_readings

DAY = dt.datetime(2024, 1, 31)


def at(clock, days=0):
    h, m, s = clock.split(":")
    sec = float(s)
    return DAY + dt.timedelta(days=days, hours=int(h), minutes=int(m), seconds=int(sec),
                              microseconds=round((sec - int(sec)) * 1e6))


# Made-up readings for the test: plate -> list of (camera, time, speed).
CASES = {
    "CLEAN": [(1, at("08:00:00"), 100.0), (2, at("08:00:45"), 90.0), (3, at("08:01:30"), 80.0)],
    "ALL5": [(1, at("08:10:00"), 120.0), (2, at("08:10:30"), 130.0), (3, at("08:11:00"), 100.0)],
    "EQUAL": [(1, at("08:20:00"), 110.0), (2, at("08:20:45"), 110.0), (3, at("08:21:30"), 70.0)],
    "ENDLIM": [(1, at("08:30:00"), 100.0), (2, at("08:30:45"), 100.0), (3, at("08:31:30"), 85.0)],
    "EDGE": [(1, at("09:00:00"), 120.0), (2, at("09:10:00"), 80.0), (3, at("09:20:00"), 80.0)],
    "OVER": [(1, at("10:00:00"), 120.0), (2, at("10:10:00.000001"), 80.0), (3, at("10:11:00"), 80.0)],
    "TIE": [(1, at("11:00:00"), 120.0), (2, at("11:00:00"), 120.0), (3, at("11:01:00"), 80.0)],
    "NOC": [(1, at("11:30:00"), 130.0), (2, at("11:30:30"), 130.0)],
    "FAN": [(1, at("12:00:00"), 120.0), (1, at("12:01:00"), 100.0), (2, at("12:02:00"), 115.0),
            (3, at("12:03:00"), 60.0)],
    "BRAKE": [(1, at("13:00:00"), 80.0), (2, at("13:00:20"), 80.0), (3, at("13:00:40"), 80.0)],
    "NIGHT": [(1, at("23:59:40"), 120.0), (2, at("00:00:10", 1), 120.0), (3, at("00:00:55", 1), 50.0)],
    "NAN": [(1, at("14:00:00"), float("nan")), (2, at("14:00:30"), 200.0), (3, at("14:01:00"), None)],
    "UNKNOWN": [(99, at("15:00:00"), 300.0)],
}
# plate -> (journeys, fan-out violations, distinct violations, documents, by-rule violations)
EXPECTED = {
    "CLEAN": (1, 0, 0, 0, 0),
    "ALL5": (1, 5, 5, 1, 5),
    "EQUAL": (1, 0, 0, 0, 0),
    "ENDLIM": (1, 1, 1, 1, 1),
    "EDGE": (1, 1, 1, 1, 1),
    "OVER": (0, 0, 0, 0, 1),
    "TIE": (0, 0, 0, 0, 3),
    "NOC": (0, 0, 0, 0, 3),
    "FAN": (2, 4, 3, 1, 3),
    "BRAKE": (1, 0, 0, 0, 0),
    "NIGHT": (1, 3, 3, 2, 3),
    "NAN": (1, 1, 1, 1, 1),
    "UNKNOWN": (0, 0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def frames(spark):
    rows = []
    n = 0
    for plate, reads in CASES.items():
        for cam, ts, speed in reads:
            n += 1
            rows.append((f"{n:016x}", 1, plate, cam, ts, speed, None, ts))
            if plate == "ALL5":
                # A retry of the same reading arriving later must not count twice.
                rows.append((f"{n:016x}", 1, plate, cam, ts, speed, "edge", ts + dt.timedelta(seconds=5)))
    schema = ("event_id string, batch_id int, car_plate string, camera_id int, timestamp timestamp, "
              "speed_reading double, producer_id string, sent_at timestamp")
    events = spark.createDataFrame(rows, schema)
    cams = spark.createDataFrame(
        [(1, 3.0, 101.0, 152.5, 110), (2, 3.1, 101.1, 153.5, 110), (3, 3.2, 101.2, 154.5, 90)],
        "camera_id int, latitude double, longitude double, position double, speed_limit int",
    )
    return camera_readings(events), cams


def _per_plate(df):
    return {r[0]: r[1] for r in df.groupBy("car_plate").count().collect()}


def test_counts_per_plate(frames):
    readings, cams = frames
    j = det.journeys(readings, cams, keep_limits=True)
    jv = det.journey_violations(j)
    v = det.distinct_violations(jv)
    d = docs.daily_documents(v)
    rule = det.detect_violations_by_rule(readings, cams)
    got = {name: _per_plate(df) for name, df in
           {"j": j, "jv": jv, "v": v, "d": d, "rule": rule}.items()}
    for plate, (nj, njv, nv, nd, nr) in EXPECTED.items():
        assert (got["j"].get(plate, 0), got["jv"].get(plate, 0), got["v"].get(plate, 0), got["d"].get(plate, 0),
                got["rule"].get(plate, 0)) == (nj, njv, nv, nd, nr), plate


def test_midnight_average_is_dated_by_its_end(frames):
    readings, cams = frames
    v = det.detect_violations(readings, cams).where(F.col("car_plate") == "NIGHT")
    dates = {(r.type, r.camera_id_start, r.date) for r in v.collect()}
    assert ("average", 1, dt.date(2024, 2, 1)) in dates
    assert ("instantaneous", 1, dt.date(2024, 1, 31)) in dates


def test_travel_speed_catches_the_braking_vehicle(frames):
    readings, cams = frames
    t = det.segment_travel_speed(readings, cams).where(F.col("car_plate") == "BRAKE")
    assert sorted(round(r.travel_speed, 6) for r in t.collect()) == [180.0, 180.0]
    assert all(r.over_limit for r in t.collect())


def test_ids_are_stable_and_distinct(frames):
    readings, cams = frames
    a = det.detect_violations(readings, cams).select("violation_id").collect()
    b = det.detect_violations(readings.repartition(3), cams).select("violation_id").collect()
    assert sorted(a) == sorted(b)
    assert len({r[0] for r in a}) == len(a)


def _listed(violations):
    return sorted(map(repr, violations.select(*det.VIOLATION_COLUMNS).collect()))


def test_violations_equal_those_of_the_listed_journeys(spark, frames):
    readings, cams = frames
    rng = random.Random(5)
    # Made-up dense traffic over several time slots, with equal times on purpose.
    crowd = [(f"c{k}", 1, f"P{k % 3}", rng.choice([1, 2, 2, 3]), DAY + dt.timedelta(seconds=30 * rng.randrange(1500)),
              float(rng.randrange(80, 130))) for k in range(900)]
    dense = spark.createDataFrame(crowd, "event_id string, batch_id int, car_plate string, camera_id int, "
                                         "timestamp timestamp, speed_reading double")
    for rows, cam_c in ((readings, 3), (dense, 3), (dense, 1)):
        every = det.journeys(rows, cams, cam_c=cam_c, keep_limits=True)
        expected = _listed(det.distinct_violations(det.journey_violations(every)))
        assert expected and _listed(det.detect_violations(rows, cams, cam_c=cam_c)) == expected


def test_a_busy_plate_does_not_multiply_into_journeys(spark, frames):
    # 400 readings at each camera within the bound: 64 million journeys, 1,200 speeding readings.
    busy = spark.range(1200).select(
        F.col("id").cast("string").alias("event_id"), F.lit("BUSY").alias("car_plate"),
        (F.floor(F.col("id") / 400) + 1).cast("int").alias("camera_id"),
        F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 200_000).alias("timestamp"),
        F.lit(150.0).alias("speed_reading"),
    )
    found = det.detect_violations(busy, frames[1]).groupBy("type").count().collect()
    assert {r["type"]: r["count"] for r in found} == {"instantaneous": 1200, "average": 2 * 400 * 400}
