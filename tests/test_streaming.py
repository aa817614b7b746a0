"""Streaming jobs: final results equal the batch statements, across restarts and replays."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from speedwatch.operators.detection import VIOLATION_COLUMNS
from speedwatch.plans import inputs, streams
from speedwatch.streaming import detection as sd
from speedwatch.streaming.detection import _append_new_violations
from tests.helpers import  spark_rows

STREAM_JOBS = [
    "stream_violations",
    "stream_ingest_readings",
    "stream_daily_documents",
    "stream_minute_counts",
    "stream_count_spikes",
    "stream_speed_monitor",
]


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The tables that the streams read, each as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("camera", "event_message", "violation_feed"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_no_violation_gives_no_documents(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/camera.parquet").write.parquet(f"{tmp_path}/camera.parquet")
    spark.read.parquet(f"{sf001}/event_message.parquet").limit(1).write.parquet(f"{tmp_path}/event_message.parquet")
    assert streams.stream_daily_documents(spark, str(tmp_path)).count() == 0


def _split_messages(spark, tables_dir, parts):
    """The message table cut into ``parts`` files in arrival order, as a live topic delivers it."""
    folder = tempfile.mkdtemp(prefix="messages-")
    msgs = spark.read.parquet(f"{tables_dir}/event_message.parquet")
    ranked = msgs.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("timestamp", "topic", "partition", "offset")
    ))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp-{i}")
    return folder


def _publish(folder, i):
    src = f"{folder}/tmp-{i}"
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, name), os.path.join(folder, f"event_message-{i:03d}.parquet"))


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    table = f"{out}/violations"
    v = streams.stream_violations(spark, sf001).limit(50).checkpoint()
    _append_new_violations(v, 0, table)
    before = sorted(spark_rows(spark.read.parquet(table)))
    _append_new_violations(v, 0, table)
    _append_new_violations(v, 1, table)
    after = sorted(spark_rows(spark.read.parquet(table)))
    assert before == after


def test_late_readings_are_dropped_and_counted(spark, tmp_path):
    # Made-up readings for the test: two journeys an hour apart, then one more than a day older.
    import datetime as dt
    import json

    def msg(eid, cam, ts, off):
        value = json.dumps({"event_id": eid, "batch_id": 1, "car_plate": "LATE 1", "camera_id": cam,
                            "timestamp": ts.isoformat(), "speed_reading": 150.0})
        return (f"cam-{cam:02d}", 0, off, ts, b"LATE 1", value)

    t0 = dt.datetime(2026, 3, 10, 12, 0, 0)
    fresh = [msg(f"e{c}", c, t0 + dt.timedelta(seconds=30 * c), c) for c in (1, 2, 3)]
    old = t0 - dt.timedelta(hours=30)
    late = [msg(f"l{c}", c, old + dt.timedelta(seconds=30 * c), 10 + c) for c in (1, 2, 3)]
    t1 = t0 + dt.timedelta(hours=1)
    later = [msg(f"f{c}", c, t1 + dt.timedelta(seconds=30 * c), 20 + c) for c in (1, 2, 3)]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value string"
    folder = str(tmp_path / "msgs")
    spark.createDataFrame(fresh, schema).coalesce(1).write.parquet(f"{folder}/a")
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{folder}/b")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{folder}/c")
    for part in ("a", "b", "c"):
        time.sleep(0.05)
        name = [f for f in os.listdir(f"{folder}/{part}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/{part}/{name}", f"{folder}/m-{part}.parquet")
    cams = spark.createDataFrame([(1, 110), (2, 110), (3, 90)], "camera_id int, speed_limit int")
    out = str(tmp_path / "out")
    run = sd.run_stream_violations(spark, folder, "m-*.parquet", cams, out, max_files_per_trigger=1)
    got = spark.read.parquet(run.tables["violations"])
    assert got.where(F.col("timestamp_start") < F.lit(t0)).count() == 0
    assert got.count() == 10
    assert run.dropped_by_watermark == 3
    metrics = spark.read.parquet(run.tables["metrics"]).agg(F.sum("dropped_readings"), F.count("*"), F.sum("input_rows")).first()
    assert tuple(metrics) == (3, 3, 9)


@pytest.mark.parametrize("order", ["first copies first", "later copies first", "two micro-batches"])
def test_the_first_message_of_a_reading_counts(spark, tmp_path, order):
    # Made-up readings for the test: 50 km/h as first sent, 150 km/h in a later copy.
    import datetime as dt
    import json

    t0 = dt.datetime(2026, 3, 10, 12, 0, 0)

    def messages(speed, sent):
        value = lambda c: json.dumps({"event_id": f"e{c}", "car_plate": "COPY 1", "camera_id": c, "speed_reading": speed,
                                      "timestamp": (t0 + dt.timedelta(minutes=c)).isoformat()})
        return [(f"cam-{c:02d}", 0, 10 * sent + c, t0 + dt.timedelta(hours=sent), b"COPY 1", value(c)) for c in (1, 2, 3)]

    first, later = messages(50.0, 1), messages(150.0, 2)
    parts = {"first copies first": [first + later], "later copies first": [later + first], "two micro-batches": [first, later]}[order]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value string"
    for k, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/messages/{k}")
    cams = spark.createDataFrame([(1, 110), (2, 110), (3, 90)], "camera_id int, speed_limit int")
    run = sd.run_stream_violations(spark, f"{tmp_path}/messages/*", "*.parquet", cams, f"{tmp_path}/out", max_files_per_trigger=1)
    assert run.batches == len(parts)
    assert sd.violations_table(spark, run.tables["violations"]).count() == 0
    assert spark.read.parquet(run.tables["metrics"]).agg(F.sum("kept_readings"), F.sum("repeated")).first() == (3, 3)


def test_days_that_look_back_over_gaps(spark):
    from datetime import date, timedelta

    from speedwatch.streaming.feed import _days_around

    at = lambda n: date(2026, 1, 1) + timedelta(n)
    held = {1: 3, 2: 1, 30: 20, 60: 2, 61: 9, 200: 1, 201: 50}
    rows = spark.createDataFrame([(at(d),) for d, n in held.items() for _ in range(n)], "day date")
    around = lambda *days: tuple([(d - at(0)).days for d in part] for part in _days_around(rows, [at(d) for d in days], 10))
    assert around(2) == ([2, 30], [1, 2, 30])
    assert around(60) == ([60, 61, 200], [30, 60, 61, 200])
    assert around(201) == ([201], [61, 200, 201])
    assert around(1, 201) == ([1, 2, 30, 201], [1, 2, 30, 61, 200, 201])


def test_documents_follow_violations_across_runs(spark, sf001):
    from speedwatch.operators.documents import daily_documents, latest_documents

    folder = _split_messages(spark, sf001, 3)
    out = tempfile.mkdtemp(prefix="docs-run-")
    cams = inputs.cameras(spark, sf001)
    _publish(folder, 1)
    v = sd.run_stream_violations(spark, folder, "event_message-*.parquet", cams, out, max_files_per_trigger=1)
    sd.run_stream_documents(spark, v.tables["violations"], out)
    _publish(folder, 2)
    _publish(folder, 3)
    sd.run_stream_violations(spark, folder, "event_message-*.parquet", cams, out, max_files_per_trigger=1)
    d = sd.run_stream_documents(spark, v.tables["violations"], out)
    got = latest_documents(spark.read.parquet(d.tables["documents"]), "micro_batch").select(
        "car_plate", "date", "violations", "violation_count", "max_speed"
    )
    expected = daily_documents(spark.read.parquet(v.tables["violations"]).select(*VIOLATION_COLUMNS))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)
