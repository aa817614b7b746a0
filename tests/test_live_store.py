"""One store fed by past violations and by camera messages. All plates and readings are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from speedwatch import jobs
from speedwatch.plans import store as plans
from speedwatch.plans import streams
from speedwatch.plans.stored import find_stored_violations
from speedwatch.streaming.detection import message_files
from tests.helpers import spark_rows

T0 = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
MESSAGE = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
HISTORY = (
    "violation_id string, car_plate string, camera_id_start string, camera_id_end string, timestamp_start string, "
    "timestamp_end string, speed_reading string"
)


def _messages(spark, plates, folder, name):
    rows = []
    for plate in plates:
        for camera in (1, 2, 3):
            at = T0 + dt.timedelta(minutes=camera)
            value = {"event_id": f"{plate}-{camera}", "camera_id": camera, "car_plate": plate, "speed_reading": 150.0,
                     "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")}
            rows.append((f"cam-{camera}", 0, len(rows), at, plate, json.dumps(value)))
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{folder}/{name}")


def _history(spark, folder, dates):
    rows = [(f"h-{d}", "P 1", "1", "2", f"{d}T08:00:00Z", f"{d}T08:05:00Z", "130") for d in dates]
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{folder}/violation_history.parquet")
    return str(folder)


def test_both_sources_share_the_store(spark, tmp_path):
    store, messages = str(tmp_path / "store"), str(tmp_path / "messages")
    cameras = spark.createDataFrame([(c, 100) for c in (1, 2, 3)], "camera_id int, speed_limit int")
    jobs.load_history(spark, _history(spark, tmp_path / "a", ["2026-03-02", "2020-01-01"]), store)
    for name, plates in (("m1", ["P 1"]), ("m2", ["P 2", "P 1"])):
        _messages(spark, plates, messages, name)
        jobs.follow(message_files(spark, f"{messages}/*", "*.parquet"), cameras, store)

    def documents():
        return {(r.car_plate, str(r.date)): r.violation_count for r in jobs.stored_documents(spark, store).collect()}

    assert documents() == {("P 1", "2026-03-02"): 6, ("P 2", "2026-03-02"): 5, ("P 1", "2020-01-01"): 1}
    assert find_stored_violations(spark, store, car_plate="P 2").count() == 5
    jobs.monitor(spark, store)
    counted = spark.read.parquet(f"{store}/monitor/minute_counts").agg(F.sum("violations")).first()[0]
    assert counted == 12, "every stored violation is published, past ones included"

    jobs.load_history(spark, _history(spark, tmp_path / "b", ["2021-01-01"]), store)
    after_reload = {("P 1", "2026-03-02"): 5, ("P 2", "2026-03-02"): 5, ("P 1", "2021-01-01"): 1}
    assert documents() == after_reload, "dates that a reload empties lose their documents"

    jobs.apply_retention(spark, store, dt.date(2021, 1, 1) + dt.timedelta(days=5 * 365))
    assert set(documents()) == {("P 1", "2026-03-02"), ("P 2", "2026-03-02")}
    assert jobs.stored_violations(spark, store).count() == 10


def test_store_over_the_tables(spark, sf001):
    report = streams.live_violation_store(spark, sf001).cache()
    totals = report.agg(F.sum("historic"), F.sum("live"), F.sum(F.size("violations"))).first()
    assert totals[0] == plans.load_historic_violations(spark, sf001).count()
    assert totals[1] > 0 and totals[2] == totals[0] + totals[1]
    assert report.select("car_plate", "date").distinct().count() == report.count()


def test_other_rule_and_late_violations(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    jobs.detect(spark, sf001, store)
    before = sorted(spark_rows(spark.read.parquet(f"{store}/violations")), key=repr)
    assert jobs.recover_late(spark, sf001, store).count() == len(before), "nothing was lost, so nothing is added"
    first = jobs.detect_by_travel_time(spark, sf001, store).count()
    assert jobs.detect_by_travel_time(spark, sf001, store).count() == first > 0
    assert sorted(spark_rows(spark.read.parquet(f"{store}/violations")), key=repr) == before
