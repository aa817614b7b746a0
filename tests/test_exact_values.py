"""Hand-built rows for values that are easily merged, cut or lost."""

import datetime as dt

from pyspark.sql import functions as F

from speedwatch.functions.ids import violation_id
from speedwatch.operators.detection import VIOLATION_COLUMNS
from speedwatch.operators.documents import latest_documents
from speedwatch.operators.trends import trend_report
from speedwatch.plans import store
from speedwatch.sources.csv import read_vehicles_csv
from speedwatch.sources.messages import parse_event_messages
from speedwatch.streaming import detection as stream
from speedwatch.streaming.sinks import BATCH_COLUMN, read_or_empty

T0 = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
ROW = "violation_id string, car_plate string, type string, camera_id_start int, camera_id_end int, timestamp_start timestamp, timestamp_end timestamp, measured_speed double, speed_limit int, date date"


def test_near_and_huge_speeds_have_their_own_ids(spark):
    speeds = [100.0, 100.0000001, 100.00000010000001, 1e13, 2e13, float("inf"), 0.0]
    df = spark.createDataFrame([(s,) for s in speeds], "s double")
    t = F.lit(T0)
    ids = df.select(violation_id(F.lit("P"), F.lit("instantaneous"), F.lit(1), F.lit(None), t, F.lit(None), F.col("s")))
    assert ids.distinct().count() == len(speeds)


def _violation(plate, minute, speed=120.0):
    at = T0 + dt.timedelta(minutes=minute)
    return (f"{plate}-{minute}", plate, "instantaneous", 1, None, at, None, speed, 100, at.date())


def test_later_micro_batches_keep_other_vehicles_documents(spark, tmp_path):
    table = str(tmp_path / "documents")
    batches = [[_violation("P 1", 0)], [_violation("P 2", 1)], [_violation("P 1", 2), _violation("P 3", 3)]]
    for number, rows in [*enumerate(batches), (2, batches[2])]:
        stream._documents_batch(spark.createDataFrame(rows, ROW).select(*VIOLATION_COLUMNS), number, table)
    found = sorted((r.car_plate, r.violation_count) for r in latest_documents(spark.read.parquet(table), BATCH_COLUMN).collect())
    assert found == [("P 1", 2), ("P 2", 1), ("P 3", 1)]


def test_camera_ids_beyond_the_integer_range_are_set_aside(spark):
    value = '{"event_id": "e", "camera_id": 99999999999, "timestamp": "2026-03-02T08:00:00Z"}'
    message = spark.createDataFrame([("cam-01", 0, 0, T0, value)], "topic string, partition int, offset long, timestamp timestamp, value string")
    assert parse_event_messages(message).first().reason == "camera_id out of range"


def test_lines_of_many_small_files_are_numbered_in_file_order(spark, tmp_path):
    for k in range(24):
        lines = [f"P {k}-{i},o,a,Sedan,2026-01-01T00:00:00Z" for i in range(3)]
        (tmp_path / f"part-{k:02}.csv").write_text("car_plate,owner_name,owner_addr,vehicle_type,registration_date\n" + "\n".join(lines) + "\n")
    rows = read_vehicles_csv(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(1, 73))
    assert [r.car_plate for r in rows] == [f"P {k}-{i}" for k in range(24) for i in range(3)]


def test_alerts_at_the_start_of_the_retained_range_have_their_context(spark):
    speeds = [100.0] * 15 + [190.0] + [100.0] * 99
    rows = [_violation("P", i, s) for i, s in enumerate(speeds)]
    assert trend_report(spark.createDataFrame(rows, ROW)).first().speed_spikes == 1


def test_default_cursor_is_utc():
    assert store.DEFAULT_CURSOR.utcoffset() == dt.timedelta(0)


def test_a_table_without_files_reads_as_no_rows(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
