"""Streaming jobs run to completion over the stored message and feed tables.

Each run drains its input with an available-now trigger into a new folder under the
session's checkpoint root and returns the resulting table. The same functions in
``speedwatch.streaming`` take a trigger interval to run continuously against live input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedwatch import jobs
from speedwatch.operators.documents import daily_documents, documents_by_source, flatten_documents, latest_documents
from speedwatch.operators import trends
from speedwatch.plans import inputs
from speedwatch.session import prepare, run_folder
from speedwatch.sources.tables import table_pattern
from speedwatch.streaming import detection as sd
from speedwatch.streaming import feed as sf
from speedwatch.streaming.sinks import BATCH_COLUMN, read_if_present, read_or_empty

READINGS = (
    "event_id string, batch_id int, car_plate string, camera_id int, timestamp timestamp, speed_reading double, "
    "topic string, partition int, offset bigint"
)
DELIVERIES_AT_ONCE = 4
MONITOR = (
    "timestamp_start timestamp, violation_id string, car_plate string, measured_speed double, rolling_mean double, "
    "previous_mean double, anomaly string"
)


def stream_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations detected from the camera message stream with a 24-hour watermark."""
    prepare(spark)
    out = run_folder(spark, "stream_violations")
    run = sd.run_stream_violations(spark, table_pattern(tables_dir, "event_message"), "*", inputs.cameras(spark, tables_dir), out)
    return sd.violations_table(spark, run.tables["violations"])


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated reading table built from the camera message stream."""
    prepare(spark)
    out = run_folder(spark, "stream_ingest_readings")
    run = sd.run_stream_ingest(spark, table_pattern(tables_dir, "event_message"), "*", out)
    return read_or_empty(spark, run.tables["readings"], READINGS)


def stream_daily_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents kept current from the streamed violations."""
    prepare(spark)
    out = run_folder(spark, "stream_daily_documents")
    run = sd.run_stream_violations(spark, table_pattern(tables_dir, "event_message"), "*", inputs.cameras(spark, tables_dir), out)
    if read_if_present(spark, run.tables["violations"]) is None:
        return daily_documents(sd.violations_table(spark, run.tables["violations"]))
    docs = sd.run_stream_documents(spark, run.tables["violations"], out)
    versions = spark.read.parquet(docs.tables["documents"])
    return latest_documents(versions, BATCH_COLUMN).select("car_plate", "date", "violations", "violation_count", "max_speed")


def live_violation_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past violations and those detected from the message stream, in one store, per plate and day."""
    prepare(spark)
    store = run_folder(spark, "violation_store")
    jobs.load_history(spark, tables_dir, store)
    messages = sd.message_files(spark, table_pattern(tables_dir, "event_message"), "*")
    jobs.follow(messages, inputs.cameras(spark, tables_dir), store)
    schema = sd.violation_schema().add("source", "string")
    return documents_by_source(read_or_empty(spark, f"{store}/violations", schema))


def stream_changing_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations from a stream of deliveries, each judged by the speed limit in force when the vehicle passed.

    What the stream loses to readings that come too late for it is added at the end.
    """
    prepare(spark)
    out = run_folder(spark, "stream_changing_limits")
    cameras, changes = (lambda: inputs.cameras(spark, tables_dir)), (lambda: inputs.table(spark, tables_dir, "limit_change"))
    source = sd.stage_deliveries(inputs.table(spark, tables_dir, "rush_message"), "delivery", f"{out}/messages")
    run = sd.follow_messages(sd.message_files(spark, source, "*.parquet", 1), cameras, out, limit_changes=changes)
    found = sd.violations_table(spark, run.tables["violations"])
    recovered = sd.recover_dropped(spark, out, cameras(), changes())
    return found if recovered is None else found.unionByName(recovered).dropDuplicates(["violation_id"])


def store_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per minute, past and live, late ones included, as the dashboard counts them.

    All jobs write one store and publish what they change. The minutes are counted from the published
    documents; the store only tells which of them are past violations.
    """
    prepare(spark)
    store = run_folder(spark, "violation_store")
    cameras = inputs.cameras(spark, tables_dir)
    source = sd.stage_deliveries(inputs.table(spark, tables_dir, "rush_message"), "delivery", f"{store}/messages")
    jobs.follow(sd.message_files(spark, source, "*.parquet", DELIVERIES_AT_ONCE), cameras, store)
    jobs.recover_dropped_readings(spark, store, cameras)
    jobs.load_history(spark, tables_dir, store)
    shown = flatten_documents(spark.read.parquet(f"{store}/feed"))
    past = read_or_empty(spark, f"{store}/violations", sd.violation_schema().add("source", "string")).where("source = 'historic'")
    return trends.minutes_by_source(shown, past)


def _feed_run(spark: SparkSession, tables_dir: str, name: str, view: str):
    prepare(spark)
    return sf.run_feed_monitor(spark, table_pattern(tables_dir, "violation_feed"), "*", run_folder(spark, name), views=[view])


def stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute violation counts kept from the change-feed stream."""
    run = _feed_run(spark, tables_dir, "stream_minute_counts", "counts")
    return read_or_empty(spark, run.tables["minute_counts"], "bucket timestamp, violations bigint")


def stream_count_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-count alerts raised from the change-feed stream."""
    run = _feed_run(spark, tables_dir, "stream_count_spikes", "counts")
    columns = "bucket timestamp, violations bigint, previous_violations bigint, spike boolean"
    return read_or_empty(spark, run.tables["count_spikes"], columns).where("spike").drop("spike")


def stream_speed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live speed series from the change-feed stream, with rolling means and alerts."""
    run = _feed_run(spark, tables_dir, "stream_speed_monitor", "speeds")
    return read_or_empty(spark, run.tables["speed_monitor"], MONITOR)
