"""Hand-built roads, readings and registrations for the enforcement reports. All plates and owners are made up."""

import datetime as dt

import pytest

from speedwatch.operators import detection, documents, geo, registry, traffic
from speedwatch.sources.readings import camera_readings

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, tzinfo=UTC)  # a Monday
VIOLATION = (
    "violation_id string, car_plate string, type string, camera_id_start int, camera_id_end int, "
    "timestamp_start timestamp, timestamp_end timestamp, measured_speed double, speed_limit int, date date"
)
EVENT = (
    "event_id string, batch_id int, car_plate string, camera_id int, timestamp timestamp, speed_reading double, "
    "producer_id string, sent_at timestamp"
)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def plain(rows):
    """Rows as tuples, with instants as minutes since the start."""
    def value(v):
        return (v.astimezone(UTC) - T0) / dt.timedelta(minutes=1) if isinstance(v, dt.datetime) else v
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def cameras(spark):
    rows = [(1, -37.0, 145.0, 10.0, 100), (2, -37.1, 145.1, 20.0, 100), (3, -37.2, 145.2, 30.0, 90)]
    return spark.createDataFrame(rows, "camera_id int, latitude double, longitude double, position double, speed_limit int")


def events(spark, rows):
    """Rows of event, plate, camera, minute, speed and, if not at once, the minute of sending."""
    full = [(e, 1, plate, cam, minutes(at), speed, "p", minutes(sent[0] if sent else at)) for e, plate, cam, at, speed, *sent in rows]
    return spark.createDataFrame(full, EVENT)


def violation(plate, minute, kind="average", start=1, end=2, speed=120.0, number=0):
    at = minutes(minute)
    return (f"{plate}-{minute}-{number}", plate, kind, start, end, at, at, speed, 100, at.date())


def test_speed_rules_are_told_apart(spark, cameras):
    # 10 km in 5 minutes is 120 km/h, in 6 minutes exactly the limit of 100.
    rows = [
        ("a1", "BRAKES", 1, 0, 80.0), ("a2", "BRAKES", 2, 5, 80.0),
        ("b1", "AT LIMIT", 1, 0, 100.0), ("b2", "AT LIMIT", 2, 6, 100.0),
        ("c1", "SPOT", 1, 0, 101.0), ("c2", "SPOT", 2, 9, 60.0),
        ("d1", "ALL", 1, 0, 130.0), ("d2", "ALL", 2, 5, 130.0), ("d3", "ALL", 2, 5, 90.0),
        ("e1", "UNKNOWN", 1, 0, None), ("e2", "UNKNOWN", 2, 5, None),
        ("f1", None, 1, 0, 150.0), ("f2", None, 2, 5, 150.0),
        ("g1", "AT ONCE", 1, 0, 80.0), ("g2", "AT ONCE", 2, 0, 80.0),
    ]
    readings = camera_readings(events(spark, rows))
    found = detection.segment_travel_violations(readings, cameras)
    assert found.columns == detection.VIOLATION_COLUMNS
    assert plain(found.select("car_plate", "measured_speed", "timestamp_end").collect()) == [
        ("ALL", 120.0, 5.0), ("BRAKES", 120.0, 5.0), ("UNKNOWN", 120.0, 5.0)
    ]
    report = detection.speed_rule_comparison(readings, cameras).collect()
    assert [tuple(r) for r in report] == [(T0.date(), 1, 2, 6, 3, 2, 4, 2)]


def test_profile_by_hour_of_the_week(spark, cameras):
    sunday = 6 * 24 * 60 + 15 * 60 + 59
    rows = [("a", "P", 1, 0, 120.0), ("b", None, 1, 7 * 24 * 60, 80.0), ("c", "P", 1, 5, None), ("d", "P", 2, sunday, None), ("e", "P", 9, 0, 99.0)]
    report = traffic.camera_hourly_profile(camera_readings(events(spark, rows)), cameras).collect()
    assert plain(report) == [(1, 8, 3, 0.5, 100.0), (2, 167, 1, None, None)]


def test_pairs_of_repeat_offenders(spark, cameras):
    rows = [violation("P", m) for m in range(2)] + [violation("P", m, start=2, end=3) for m in range(2)]
    rows += [violation("P", 9, start=2, end=1), violation("P", 9, "instantaneous", 1, None), violation("P", 9, start=7)]
    rows += [violation("Q", 0), violation(None, 0), violation("R", 0, end=None)]
    report = documents.repeat_offender_segments(spark.createDataFrame(rows, VIOLATION), cameras)
    assert plain(report.collect()) == [
        ("P", 1, 2, 2, 1, "high"), ("P", 2, 1, 1, 3, "high"), ("P", 2, 3, 2, 1, "high"), ("Q", 1, 2, 1, 1, "normal")
    ]


def test_rising_hours(spark, cameras):
    counts = {0: 1, 1: 2, 2: 4, 3: 4, 4: 5, 15: 1, 16: 2, 17: 3, 19: 4, 30: 2, 31: 1}
    rows = [violation("P", 60 * hour, number=k) for hour, n in counts.items() for k in range(n)]
    report = geo.emerging_hotspots(spark.createDataFrame(rows, VIOLATION), cameras)
    assert plain(report.collect()) == [(2, 0.0, 120.0, 3, 1, 4), (2, 900.0, 1020.0, 3, 1, 3)]


def test_notices_go_to_the_holder_at_the_time(spark):
    def line(number, plate, minute, owner):
        text = minute if isinstance(minute, str) else minutes(minute).strftime("%Y-%m-%dT%H:%M:%SZ")
        return (number, plate, owner, "street", "Sedan", text)

    vehicle = spark.createDataFrame(
        [line(1, "P", 10, "second"), line(2, "P", -99999, "first"), line(3, "P", 10, "tied"), line(4, "P", "soon", "invalid"),
         line(5, "P", "9999-12-31T00:00:00Z", "last"), line(6, "Q", 5, "too late")],
        "record_no bigint, car_plate string, owner_name string, owner_addr string, vehicle_type string, registration_date string",
    )
    rows = [violation("P", 9), violation("P", 10, speed=150.0), violation("P", 11, speed=None), violation("Q", 4), violation(None, 4)]
    report = registry.violation_notices(spark.createDataFrame(rows, VIOLATION), vehicle)
    assert plain(report.select("car_plate", "record_no", "owner_name", "violations", "first_start", "max_speed").collect()) == [
        ("P", 1, "second", 2, 10.0, 150.0), ("P", 2, "first", 1, 9.0, 120.0), ("Q", None, None, 1, 4.0, 120.0)
    ]
    changes = {r.record_no: r.change for r in registry.registration_changes(vehicle).select("record_no", "change").collect()}
    assert changes == {1: "insert", 2: "ignored", 3: "ignored", 5: "update", 6: "insert"}
    assert tuple(registry.load_audit(vehicle).first()) == (6, 1, 2, 1, 2)


def test_late_readings_and_the_violations_they_complete(spark, cameras):
    day = 24 * 60
    rows = [
        ("a1", "P", 1, 0, 120.0), ("a2", "P", 2, 5, 90.0), ("a3", "P", 3, 10, 80.0, 2 * day),
        ("b1", "Q", 1, 0, 130.0), ("b2", "Q", 2, 5, 90.0), ("b3", "Q", 3, 10, 80.0), ("b3", "Q", 3, 10, 80.0, 2 * day),
        ("on time", "R", 1, day + 10, 80.0), ("sent together", "R", 1, 3 * day, 80.0, 2 * day),
    ]
    stream = events(spark, rows)
    late = traffic.late_readings(stream)
    assert late.count() == 0, "exactly a day behind is not late"
    stream = stream.unionByName(events(spark, [("newer", "R", 1, day + 11, 80.0)]))
    late = traffic.late_readings(stream)
    assert plain(late.select("event_id", "behind").collect()) == [("a3", 86460.0), ("b3", 86460.0)]
    assert "Python" not in late._jdf.queryExecution().toString()
    lost = traffic.recover_late_violations(stream, cameras)
    assert plain(lost.select("car_plate", "type", "timestamp_start").collect()) == [("P", "average", 0.0), ("P", "instantaneous", 0.0)]
