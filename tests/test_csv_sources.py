"""CSV inputs read into the table shapes, with file order kept for registrations."""

import math

from speedwatch.operators import registry
from speedwatch.sources import csv
from speedwatch.sources.registry import parsed_history


def test_csv_inputs(spark, tmp_path):
    # Made-up rows for the test, with padded header names as exported files can have.
    (tmp_path / "camera.csv").write_text(
        " camera_id ,latitude,longitude,position, speed_limit\n1,3.05,101.4,152.5,110.0\n2,3.06,101.41,153.5,110\n"
    )
    lines = ["car_plate,owner_name,owner_addr,vehicle_type,registration_date"]
    for i in range(300):
        lines.append(f"P {i % 7},Owner {i},Addr {i},Sedan,20{10 + i % 10}-01-01T00:00:00Z")
    (tmp_path / "vehicle.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "history.csv").write_text(
        "violation_id,car_plate,camera_id_start,camera_id_end,timestamp_start,timestamp_end,speed_reading\n"
        "a,P 1, 1,2,2024-01-01 00:00:00,,120.5\nb,P 2,1,,,,\n"
    )
    (tmp_path / "events.csv").write_text(
        "event_id ,batch_id,car_plate,camera_id,timestamp,speed_reading\n"
        "e1,1,P 1,1,2024-01-01T00:00:00Z,120.0\ne2,1,P 1,2,2024-01-01T00:00:30,NaN\n"
    )
    cams = csv.read_cameras_csv(spark, str(tmp_path / "camera.csv")).collect()
    assert [(r.camera_id, r.speed_limit, r.position) for r in cams] == [(1, 110, 152.5), (2, 110, 153.5)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        vehicles = csv.read_vehicles_csv(spark, str(tmp_path / "vehicle.csv"))
        got = sorted((r.record_no, r.owner_name) for r in vehicles.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, f"Owner {i}") for i in range(300)]
    latest = {r.car_plate: r.owner_name for r in registry.latest_vehicles(vehicles).collect()}
    # P 0 is newest in 2019 on lines 49, 119, 189 and 259; the earliest of the tied lines wins.
    assert latest["P 0"] == "Owner 49"
    hist = parsed_history(csv.read_history_csv(spark, str(tmp_path / "history.csv")))
    assert {r.violation_id: r.reason for r in hist.collect()} == {"a": None, "b": "missing timestamp_start"}
    events = csv.read_camera_events_csv(spark, str(tmp_path / "events.csv")).orderBy("event_id").collect()
    assert [r.camera_id for r in events] == [1, 2] and events[0].producer_id is None
    assert events[1].timestamp is not None and events[0].speed_reading == 120.0
    assert math.isnan(events[1].speed_reading)
