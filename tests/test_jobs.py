"""Store-writing jobs: re-running on the same input leaves every table unchanged."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from speedwatch import jobs
from tests.helpers import spark_rows


def _snapshot(spark, path):
    store, table = path.rsplit("/", 1)
    rows = jobs.stored_documents(spark, store) if table == "documents" else spark.read.parquet(path)
    return sorted(spark_rows(rows), key=repr)


def test_detect_and_history_are_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    jobs.load_cameras(spark, sf001, store)
    jobs.load_vehicles(spark, sf001, store)
    jobs.detect(spark, sf001, store)
    jobs.load_history(spark, sf001, store)
    first = {t: _snapshot(spark, f"{store}/{t}") for t in ("violations", "documents", "cameras", "vehicles")}
    jobs.detect(spark, sf001, store)
    jobs.load_history(spark, sf001, store)
    jobs.load_cameras(spark, sf001, store)
    jobs.load_vehicles(spark, sf001, store)
    second = {t: _snapshot(spark, f"{store}/{t}") for t in first}
    assert first == second
    v = spark.read.parquet(f"{store}/violations")
    assert {r[0] for r in v.select("source").distinct().collect()} == {"live", "historic"}
    docs = jobs.stored_documents(spark, store)
    assert docs.agg(F.sum("violation_count")).first()[0] == v.count()
    q = spark.read.parquet(f"{store}/historic_quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0 and q.count() > 0


def test_upsert_twice_adds_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    jobs.detect(spark, sf001, store)
    before = _snapshot(spark, f"{store}/documents")
    new = spark.read.parquet(f"{store}/violations").drop("source").limit(40)
    jobs.upsert(spark, store, new)
    jobs.upsert(spark, store, new)
    assert _snapshot(spark, f"{store}/documents") == before


def test_retention_drops_expired_dates(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    jobs.load_history(spark, sf001, store)
    as_of = dt.date(2030, 1, 1)
    cutoff = as_of - dt.timedelta(days=1825)
    kept = jobs.apply_retention(spark, store, as_of)
    assert kept.where(F.col("date") <= F.lit(cutoff)).count() == 0
    assert kept.count() > 0
    docs = jobs.stored_documents(spark, store)
    assert docs.where(F.col("date") <= F.lit(cutoff)).count() == 0


def test_relay_publishes_and_advances_the_cursor(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    jobs.detect(spark, sf001, store)
    out = tempfile.mkdtemp(prefix="feed-") + "/feed"
    start = dt.datetime(2026, 3, 20)
    nxt = jobs.relay(spark, store, start, out)
    sent = spark.read.json(out)
    docs = jobs.stored_documents(spark, store)
    selected = docs.where(F.exists("violations", lambda e: e.getField("timestamp_start") > F.lit(start)))
    assert sent.count() == selected.count() > 0
    assert nxt >= start
    again = jobs.relay(spark, store, nxt, out)
    assert again >= nxt


def test_encoded_messages_land_in_one_folder_per_camera(spark, sf001):
    out = tempfile.mkdtemp(prefix="msgs-") + "/messages"
    jobs.publish_event_messages(spark, sf001, out)
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{sf001}/camera_event.parquet").count()
    assert written.where(F.col("topic") == "cam-01").count() > 0


def test_a_write_error_fails_the_merge(spark, sf001):
    import os

    import pytest

    store = tempfile.mkdtemp(prefix="store-")
    jobs.detect(spark, sf001, store)
    new = spark.read.parquet(f"{store}/violations").drop("source").limit(5)
    new = new.checkpoint()
    broken = tempfile.mkdtemp(prefix="broken-")
    # A plain file where the documents folder should be: every write to it fails.
    with open(os.path.join(broken, "documents"), "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        jobs.upsert(spark, broken, new)
