"""Store-writing jobs and their command line.

Store layout under one folder:

* ``cameras``, ``vehicles`` (replaced as a whole on each load), ``vehicles_quarantine``
* ``violations/source=live|historic/date=YYYY-MM-DD`` — the flat system of record
* ``historic_quarantine`` — past violations set aside, with the reason
* ``documents/version=N`` — one document per plate and day; each change writes the documents it touches
  anew, and ``stored_documents`` reads the latest version of each
* ``feed/version=N`` — the same documents as Extended JSON, published whenever any job adds to them
* ``readings``, ``late_readings``, ``quarantine``, ``metrics`` — what the stream kept, what came too late,
  what could not be read, and one row of counts per micro-batch
* ``monitor/`` — the dashboard's minute counts and speed series, kept from ``feed``
* ``travel_time/`` — violations and documents of the travel-time rule, apart from the others

Loads and retention rewrite dates that live detection may also write, so run them while it is stopped.

The violations are the record that everything else follows from: jobs add only those not stored yet,
so running a job twice on the same input leaves the store unchanged. A write error raises and fails the
job instead of dropping rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedwatch.functions.schemas import FLAT_VIOLATION_COLUMNS
from speedwatch.operators import detection as det
from speedwatch.operators import documents as docs
from speedwatch.operators import registry
from speedwatch.operators.traffic import recover_late_violations
from speedwatch.plans import inputs
from speedwatch.session import checkpoint_root, prepare
from speedwatch.sources import feed as feed_codec
from speedwatch.sources.messages import kafka_messages
from speedwatch.sources.readings import stored_cameras
from speedwatch.streaming.detection import StreamRun, follow_messages, message_files, recover_dropped, run_stream_ingest, violation_schema, violations_table
from speedwatch.streaming.feed import run_feed_monitor
from speedwatch.streaming.sinks import in_values, read_if_present, touched_values


CLEARED_AT_ONCE = 16


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _by_date(df: DataFrame) -> DataFrame:
    """Rows of a date together, so that it gets few files; adaptive execution splits very large dates."""
    return df.hint("rebalance", F.col("date"))


def _clear_dates(stored: DataFrame, path: str, dates: list) -> None:
    """Leave the given dates of the table at ``path`` without rows; other dates are not touched."""
    fields = [f for f in stored.schema.fields if f.name != "date"]
    nothing = stored.sparkSession.createDataFrame([], StructType(fields)).coalesce(1)

    def clear(date: dt.date | None) -> None:
        nothing.write.mode("overwrite").parquet(f"{path}/date={date or '__HIVE_DEFAULT_PARTITION__'}")

    # Each is a tiny job of its own; a first retention run can have years of them.
    with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
        list(pool.map(clear, dates))


def load_cameras(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Replace the stored camera table with the renamed and cast dimension."""
    out = stored_cameras(inputs.cameras(spark, tables_dir))
    _overwrite(out, f"{store}/cameras")
    return spark.read.parquet(f"{store}/cameras")


def load_vehicles(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Replace the vehicle table with the newest valid registration per plate; set aside the rest."""
    vehicle = inputs.table(spark, tables_dir, "vehicle")
    _overwrite(registry.invalid_registrations(vehicle), f"{store}/vehicles_quarantine")
    _overwrite(registry.latest_vehicles(vehicle), f"{store}/vehicles")
    return spark.read.parquet(f"{store}/vehicles")


def stored_violations(spark: SparkSession, store: str) -> DataFrame | None:
    return read_if_present(spark, f"{store}/violations")


def stored_documents(spark: SparkSession, store: str) -> DataFrame | None:
    """The current document of every plate and day."""
    versions = read_if_present(spark, f"{store}/documents")
    return None if versions is None else docs.latest_documents(versions)


def update_documents(spark: SparkSession, store: str, changed: DataFrame) -> None:
    """Regroup the documents of the given plates and dates from both sources, and publish them whole.

    A document that has no violations left becomes empty, which removes it. No other document is
    read or written.
    """
    changed = changed.select("car_plate", "date").distinct().checkpoint()
    if changed.isEmpty():
        return
    versions = read_if_present(spark, f"{store}/documents")
    version = 1 + (versions.agg(F.max("version")).first()[0] if versions is not None else 0)
    flat = stored_violations(spark, store)
    rows = spark.createDataFrame([], violation_schema()) if flat is None else flat.where(in_values("date", touched_values(changed, "date")))
    grouped = docs.daily_documents(docs.same_plate_days(rows.select(*FLAT_VIOLATION_COLUMNS), changed)).alias("d")
    same = F.col("c.car_plate").eqNullSafe(F.col("d.car_plate")) & F.col("c.date").eqNullSafe(F.col("d.date"))
    empty = F.array().cast(grouped.schema["violations"].dataType)
    current = changed.alias("c").join(grouped, same, "left").select(
        "c.car_plate", "c.date", F.coalesce("violations", empty).alias("violations"),
        F.coalesce("violation_count", F.lit(0)).alias("violation_count"), "max_speed",
    )
    # In order of date, so that a lookup by date skips files; a folder per date would be many tiny files.
    current.repartitionByRange("date", "car_plate").sortWithinPartitions("date", "car_plate").write.mode("overwrite").parquet(f"{store}/documents/version={version}")
    written = spark.read.parquet(f"{store}/documents/version={version}").where("violation_count > 0")
    feed_codec.encode_documents(written).select(
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("published_at"), F.col("json").alias("doc")
    ).write.mode("overwrite").parquet(f"{store}/feed/version={version}")


def compact_documents(spark: SparkSession, store: str) -> None:
    """Keep only the current version of each document. Run it while no other job writes."""
    checkpoint_root(spark)
    stored = read_if_present(spark, f"{store}/documents")
    if stored is not None:
        newest = stored.agg(F.max("version")).first()[0]
        docs.latest_documents(stored).withColumn("version", F.lit(newest)).checkpoint().write.mode("overwrite").partitionBy("version").parquet(f"{store}/documents")


def write_live_violations(spark: SparkSession, violations: DataFrame, store: str, same: list[str] | None = None) -> None:
    """Add the violations that are not stored yet under ``source=live`` and bring their documents up to date.

    Violations are the same if their ids are, or all columns of ``same`` if given. Stored ones never change.
    """
    checkpoint_root(spark)
    new = violations.select(*FLAT_VIOLATION_COLUMNS).dropDuplicates(same or ["violation_id"]).checkpoint()
    existing = stored_violations(spark, store)
    fresh = new
    if existing is not None:
        old = existing.where(in_values("date", touched_values(new, "date")))
        old = old.where("source = 'live'") if same is None else old
        keys = same or ["violation_id"]
        old = old.select(*(F.col(c).alias(f"_{c}") for c in keys))
        fresh = new.join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_anti").checkpoint()
    _by_date(fresh).write.mode("append").partitionBy("date").parquet(f"{store}/violations/source=live")
    update_documents(spark, store, new)


def detect(spark: SparkSession, tables_dir: str, store: str, **params) -> DataFrame:
    """Detect violations from the stored readings and write them and their documents."""
    prepare(spark)
    v = det.detect_violations(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), **params)
    write_live_violations(spark, v, store)
    return violations_table(spark, f"{store}/violations/source=live")


def detect_by_travel_time(spark: SparkSession, tables_dir: str, store: str, **params) -> DataFrame:
    """Write the violations of the travel-time rule and their documents, apart from the other rule's."""
    prepare(spark)
    found = det.segment_travel_violations(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), **params)
    write_live_violations(spark, found, f"{store}/travel_time")
    return violations_table(spark, f"{store}/travel_time/violations/source=live")


def recover_late(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Add the violations that live detection lost to late readings; a second run adds nothing."""
    prepare(spark)
    found = recover_late_violations(inputs.table(spark, tables_dir, "camera_event"), inputs.cameras(spark, tables_dir))
    write_live_violations(spark, found, store)
    return violations_table(spark, f"{store}/violations/source=live")


def recover_dropped_readings(spark: SparkSession, store: str, cameras: DataFrame) -> None:
    """Add the violations that ``follow`` lost to its watermark; a second run adds nothing."""
    prepare(spark)
    checkpoint_root(spark)
    found = recover_dropped(spark, store, cameras)
    if found is not None:
        write_live_violations(spark, found, store)


def follow(messages: DataFrame, cameras: DataFrame | Callable[[], DataFrame], store: str, **params) -> StreamRun:
    """Detect violations from a stream of camera messages into the store, its documents and its feed."""
    prepare(messages.sparkSession)
    checkpoint_root(messages.sparkSession)
    return follow_messages(messages, cameras, store, lambda new, _: write_live_violations(new.sparkSession, new, store), **params)


def monitor(spark: SparkSession, store: str, trigger: str | None = None) -> StreamRun:
    """Keep the dashboard's minute counts and speed series current from the published documents.

    Start it once ``follow`` has published something.
    """
    prepare(spark)
    return run_feed_monitor(spark, f"{store}/feed/*", "*.parquet", f"{store}/monitor", trigger)


def load_history(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Replace earlier historic loads: quarantine, flat violations and their documents."""
    prepare(spark)
    checkpoint_root(spark)
    hist_in = inputs.table(spark, tables_dir, "violation_history")
    _overwrite(registry.historic_quarantine(hist_in), f"{store}/historic_quarantine")
    hist = registry.historic_violations(hist_in).checkpoint(eager=True)
    changed = hist.select("car_plate", "date")
    existing = stored_violations(spark, store)
    if existing is not None:
        changed = changed.unionByName(existing.where("source = 'historic'").select("car_plate", "date")).distinct().checkpoint()
    _by_date(hist).write.mode("overwrite").partitionBy("date").parquet(f"{store}/violations/source=historic")
    update_documents(spark, store, changed)
    return violations_table(spark, f"{store}/violations/source=historic")


def upsert(spark: SparkSession, store: str, new_violations: DataFrame) -> DataFrame:
    """Merge new violations into the store and return its documents.

    A violation is new unless one of the same plate, type, cameras, times and speed is stored, from
    either source. Merging the same violations again adds nothing.
    """
    prepare(spark)
    write_live_violations(spark, new_violations, store, ["car_plate", "date", *docs.CONTENT_KEY])
    return stored_documents(spark, store)


def apply_retention(spark: SparkSession, store: str, as_of: dt.date) -> DataFrame | None:
    """Remove violations and documents dated on or before ``as_of`` minus five years, or undated.

    Only the expired dates are rewritten.
    """
    prepare(spark)
    checkpoint_root(spark)
    changed = []
    for source in ("live", "historic"):
        stored = read_if_present(spark, f"{store}/violations/source={source}")
        if stored is not None:
            dates = stored.select("date").distinct()
            expired = touched_values(dates.subtract(docs.apply_retention(dates, as_of)), "date")
            changed.append(stored.where(in_values("date", expired)).select("car_plate", "date").distinct().checkpoint())
            _clear_dates(stored, f"{store}/violations/source={source}", expired)
    for plate_days in changed:
        update_documents(spark, store, plate_days)
    return stored_violations(spark, store)


def publish_event_messages(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Encode every camera_event row as a message and write them into one folder per camera topic."""
    from speedwatch.sources.messages import encode_event_messages, write_event_messages

    write_event_messages(encode_event_messages(inputs.table(spark, tables_dir, "camera_event")), out)


def relay(spark: SparkSession, store: str, cursor: dt.datetime, out: str) -> dt.datetime:
    """Publish documents holding a violation after ``cursor`` as Extended JSON; return the next cursor."""
    prepare(spark)
    stored = stored_documents(spark, store)
    selected = docs.change_feed(stored, cursor)
    feed_codec.encode_documents(selected).write.mode("append").json(out)
    return docs.next_cursor(stored, cursor).first()["next_cursor"]


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="speedwatch.jobs", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("cameras", "vehicles", "detect", "travel-time", "recover", "history"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--store", required=True)
        if name in ("detect", "travel-time"):
            s.add_argument("--max-gap", default=det.DEFAULT_MAX_GAP)
    e = sub.add_parser("encode")
    e.add_argument("--tables", required=True)
    e.add_argument("--out", required=True)
    r = sub.add_parser("retention")
    r.add_argument("--store", required=True)
    r.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    y = sub.add_parser("relay")
    y.add_argument("--store", required=True)
    y.add_argument("--out", required=True)
    y.add_argument("--after", required=True, type=dt.datetime.fromisoformat, help="the cursor, with its zone")
    m = sub.add_parser("monitor")
    m.add_argument("--store", required=True)
    m.add_argument("--trigger", default=None)
    s = sub.add_parser("stream")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="a folder of message files")
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    s.add_argument("--glob", default="*.parquet")
    s.add_argument("--topics", help="comma-separated topics, with --brokers")
    s.add_argument("--tables", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--trigger", default=None)
    d = sub.add_parser("recover-stream", help="add what the stream lost to late readings")
    d.add_argument("--tables", required=True)
    d.add_argument("--store", required=True)
    g = sub.add_parser("merge", help="merge violations from Parquet files")
    g.add_argument("--violations", required=True)
    g.add_argument("--store", required=True)
    i = sub.add_parser("ingest", help="keep decoded readings from message files")
    i.add_argument("--messages", required=True)
    i.add_argument("--glob", default="*.parquet")
    i.add_argument("--out", required=True)
    i.add_argument("--trigger", default=None)
    c = sub.add_parser("compact", help="drop outdated document versions")
    c.add_argument("--store", required=True)
    args = p.parse_args(argv)
    spark = prepare(SparkSession.builder.appName(f"speedwatch-{args.job}").getOrCreate())
    if args.job == "cameras":
        load_cameras(spark, args.tables, args.store)
    elif args.job == "vehicles":
        load_vehicles(spark, args.tables, args.store)
    elif args.job == "detect":
        detect(spark, args.tables, args.store, max_gap=args.max_gap)
    elif args.job == "history":
        load_history(spark, args.tables, args.store)
    elif args.job == "encode":
        publish_event_messages(spark, args.tables, args.out)
    elif args.job == "retention":
        apply_retention(spark, args.store, args.as_of)
    elif args.job == "stream":
        if args.brokers:
            messages = kafka_messages(spark, args.brokers, args.topics)
        else:
            messages = message_files(spark, args.messages, args.glob)
        follow(messages, lambda: inputs.cameras(spark, args.tables), args.store, trigger=args.trigger)
    elif args.job == "travel-time":
        detect_by_travel_time(spark, args.tables, args.store, max_gap=args.max_gap)
    elif args.job == "recover":
        recover_late(spark, args.tables, args.store)
    elif args.job == "recover-stream":
        recover_dropped_readings(spark, args.store, inputs.cameras(spark, args.tables))
    elif args.job == "merge":
        upsert(spark, args.store, spark.read.parquet(args.violations))
    elif args.job == "ingest":
        run_stream_ingest(spark, args.messages, args.glob, args.out, args.trigger)
    elif args.job == "compact":
        compact_documents(spark, args.store)
    elif args.job == "relay":
        print(relay(spark, args.store, args.after, args.out).isoformat())
    elif args.job == "monitor":
        monitor(spark, args.store, args.trigger)
    if getattr(args, "trigger", None) is not None:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
