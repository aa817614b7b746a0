"""Violation detection and reading ingest from the camera message stream.

Detection keeps the readings themselves as its state: every micro-batch stores its new readings by
event date, looks up the earlier readings of the same plates around the same times, and runs the batch
rule over both. So a plate with any number of readings costs work in proportion to them, the limits are
read afresh each time, and what is stored afterwards equals the batch result over all readings kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.functions.times import interval_micros
from speedwatch.operators.detection import (
    VIOLATION_COLUMNS,
    readings_with_limit,
    readings_with_limit_in_force,
    violations_of,
)
from speedwatch.operators.documents import daily_documents, explode_documents, latest_documents, same_plate_days
from speedwatch.session import checkpoint_root
from speedwatch.sources.messages import parse_event_messages
from speedwatch.streaming.sinks import (
    BATCH_COLUMN,
    earlier_batches,
    in_values,
    read_if_present,
    stream_source,
    touched_values,
    write_batch,
)

WATERMARK = "24 hours"


@dataclass
class StreamRun:
    """Where a streaming job wrote, and what its progress reports said."""

    tables: dict[str, str]
    dropped_by_watermark: int = 0
    input_rows: int = 0
    batches: int = 0
    progress: list = field(default_factory=list)


def _collect_progress(run: StreamRun, queries) -> StreamRun:
    for q in queries:
        for p in q.recentProgress:
            run.batches += 1
            run.input_rows += p.get("numInputRows", 0) or 0
            run.progress.append(p)
    return run


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _append_new_violations(batch: DataFrame, batch_id: int, table: str) -> None:
    spark = batch.sparkSession
    fresh = batch.select(*VIOLATION_COLUMNS).distinct().checkpoint(eager=True)
    dates = touched_values(fresh, "date")
    seen = earlier_batches(spark, table, batch_id, "date", dates)
    if seen is not None:
        fresh = fresh.join(seen.select("violation_id"), "violation_id", "left_anti")
    write_batch(fresh, table, batch_id)


READING = ["event_id", "car_plate", "camera_id", "timestamp", "speed_reading"]
ARRIVAL = ["message_timestamp", "topic", "partition", "offset"]
HOUR = 3_600_000_000
METRICS = (
    "finished_at timestamp, input_rows bigint, unreadable bigint, repeated bigint, dropped_readings bigint, "
    "kept_readings bigint, newest bigint"
)


def first_messages(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per readable ``event_id``: ``columns`` of the message that arrived first."""
    first = F.min_by(F.struct(*[c for c in columns if c != "event_id"]), F.struct(*ARRIVAL))
    return parsed.where(F.col("reason").isNull()).groupBy("event_id").agg(first.alias("r")).select("event_id", "r.*")


def _around(readings: DataFrame, reach: int):
    """A condition on ``date`` and ``timestamp``: within ``reach`` microseconds of an hour that holds one of ``readings``.

    Adjoining hours become one range, so the condition stays short; whole dates are skipped, and
    within a date's files Parquet skips what lies outside.
    """
    hours = sorted(touched_values(readings.select(F.floor(F.unix_micros("timestamp") / HOUR).alias("hour")), "hour"))
    ranges, days = [], set()
    for hour in hours:
        days |= {(dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour, microseconds=us)).date() for us in (-reach, 0, HOUR + reach)}
        if ranges and hour * HOUR - reach <= ranges[-1][1]:
            ranges[-1][1] = (hour + 1) * HOUR + reach
        else:
            ranges.append([hour * HOUR - reach, (hour + 1) * HOUR + reach])
    at = lambda us: F.lit(dt.datetime.fromtimestamp(us / 1e6, dt.timezone.utc))
    near = F.lit(False)
    for start, end in ranges:
        near = near | F.col("timestamp").between(at(start), at(end))
    return F.col("date").isin(sorted(days)) & near


@dataclass
class Rule:
    """What counts as a violation, and how long the stream waits for late readings."""

    cameras: Callable[[], DataFrame]
    limit_changes: Callable[[], DataFrame] | None
    cam_a: int
    cam_b: int
    cam_c: int
    max_gap: str | dt.timedelta
    watermark: str

    def violations(self, readings: DataFrame) -> DataFrame:
        """Violations of these readings by the limits known now."""
        if self.limit_changes:
            limited = readings_with_limit_in_force(readings, self.cameras(), self.limit_changes())
        else:
            limited = readings_with_limit(readings, self.cameras())
        return violations_of(limited, self.cam_a, self.cam_b, self.cam_c, self.max_gap)

    def with_new(self, fresh: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Violations of the new readings together with earlier ones of the same plates and times.

        Some may be known already, as they need earlier readings only.
        """
        fresh = fresh.select(*READING).where(F.col("camera_id").isin(self.cam_a, self.cam_b, self.cam_c))
        if earlier is not None:
            # A journey spans two bounds at most.
            old = earlier.where(_around(fresh, 2 * interval_micros(self.max_gap)))
            fresh = fresh.unionByName(old.select(*READING).join(fresh.select("car_plate").distinct(), "car_plate", "left_semi"))
        return self.violations(fresh)


def _newest_before(spark: SparkSession, batch_id: int, metrics: str) -> int | None:
    """The greatest event time, in microseconds, of all micro-batches before this one; each passes it on."""
    last = read_if_present(spark, f"{metrics}/{BATCH_COLUMN}={batch_id - 1}") if batch_id else None
    return last.select(F.unix_micros("newest")).first()[0] if last is not None else None


def _detect_batch(batch: DataFrame, batch_id: int, out_dir: str, rule: Rule, store_batch: Callable | None) -> None:
    """One micro-batch; every table it writes is replaced when it is replayed."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    parsed = batch.persist()
    newest = _newest_before(spark, batch_id, f"{out_dir}/metrics")
    late = F.coalesce(F.unix_micros("timestamp") < F.lit(newest).cast("long") - interval_micros(rule.watermark), F.lit(False))
    readings = first_messages(parsed, READING).withColumn("late", late).withColumn("date", F.to_date("timestamp")).checkpoint()
    counts = parsed.agg(F.count("*"), F.count("reason")).first()
    about = readings.agg(F.count("*"), F.count_if("late"), F.max(F.unix_micros("timestamp")), F.min(F.when(~F.col("late"), F.col("date")))).first()
    if counts[1]:
        unreadable = parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", F.to_date("message_timestamp").alias("day"))
        write_batch(unreadable, f"{out_dir}/quarantine", batch_id, partition_by="day")
    parsed.unpersist()
    if about[1]:
        write_batch(readings.where("late").drop("late"), f"{out_dir}/late_readings", batch_id)
    fresh = readings.where("not late").drop("late")
    earlier = earlier_batches(spark, f"{out_dir}/readings", batch_id)
    if earlier is not None and about[3]:
        # A reading's messages agree on its time, or nearly so.
        seen = earlier.where(F.col("date") >= about[3] - dt.timedelta(1)).select("event_id")
        fresh = fresh.join(seen, "event_id", "left_anti").checkpoint()
    write_batch(fresh.hint("rebalance", F.col("date")).sortWithinPartitions("date", "timestamp"), f"{out_dir}/readings", batch_id)
    kept = fresh.count()
    table = f"{out_dir}/detected" if store_batch else f"{out_dir}/violations"
    if kept:
        _append_new_violations(rule.with_new(fresh, earlier), batch_id, table)
        if store_batch:
            new = read_if_present(spark, f"{table}/{BATCH_COLUMN}={batch_id}")
            if new is not None:
                store_batch(new, batch_id)
    row = (
        dt.datetime.now(dt.timezone.utc), counts[0], counts[1], counts[0] - counts[1] - about[1] - kept, about[1], kept,
        max((x for x in (newest, about[2]) if x is not None), default=None),
    )
    row = spark.createDataFrame([row], METRICS).withColumn("newest", F.timestamp_micros("newest"))
    row.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics/{BATCH_COLUMN}={batch_id}")


def recover_dropped(
    spark: SparkSession, out_dir: str, cameras: DataFrame, limit_changes: DataFrame | None = None,
    cam_a: int = 1, cam_b: int = 2, cam_c: int = 3, max_gap: str | dt.timedelta = "10 minutes",
) -> DataFrame | None:
    """Violations that the stream lost because their readings came after the watermark."""
    late = read_if_present(spark, f"{out_dir}/late_readings")
    if late is None:
        return None
    readings = read_if_present(spark, f"{out_dir}/readings")
    first = late.groupBy("event_id").agg(F.min_by(F.struct(*READING[1:]), BATCH_COLUMN).alias("r")).select("event_id", "r.*")
    if readings is not None:
        first = first.join(readings.select("event_id"), "event_id", "left_anti")
    rule = Rule(lambda: cameras, limit_changes and (lambda: limit_changes), cam_a, cam_b, cam_c, max_gap, WATERMARK)
    return rule.with_new(first.checkpoint(), readings)


def stage_deliveries(messages: DataFrame, column: str, folder: str) -> str:
    """Write stored messages as files that a stream reads in the order in which they were delivered."""
    deliveries = sorted(r[0] for r in messages.select(column).distinct().collect())
    for number in deliveries:  # one file each, so that a micro-batch can take a whole delivery
        messages.where(F.col(column) == number).drop(column).coalesce(1).write.parquet(f"{folder}/{number:06d}")
    return f"{folder}/*"


def run_stream_violations(
    spark: SparkSession, source_dir: str, file_glob: str, cameras: DataFrame, out_dir: str, max_files_per_trigger: int | None = None, **params
) -> StreamRun:
    """Detect violations from the message files of a folder; see ``follow_messages``."""
    return follow_messages(message_files(spark, source_dir, file_glob, max_files_per_trigger), cameras, out_dir, **params)


def message_files(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Camera messages from Parquet files as a stream."""
    return stream_source(spark, source_dir, file_glob, max_files_per_trigger)


def follow_messages(
    messages: DataFrame,
    cameras: DataFrame | Callable[[], DataFrame],
    out_dir: str,
    store_batch: Callable[[DataFrame, int], None] | None = None,
    limit_changes: Callable[[], DataFrame] | None = None,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str | dt.timedelta = "10 minutes",
    watermark: str = WATERMARK,
    trigger: str | None = None,
) -> StreamRun:
    """Detect violations from any stream of camera messages, from files or a broker, until the input
    is drained (or forever with a ``trigger`` interval).

    The first message of a reading counts. A reading more than ``watermark`` behind the newest event time
    of earlier micro-batches goes to ``<out_dir>/late_readings`` instead. ``cameras`` and ``limit_changes``
    can be functions that read a table: each micro-batch calls them, so that changes apply from the next one.

    New violations are appended to ``<out_dir>/violations`` by date. With ``store_batch`` they go to
    ``<out_dir>/detected`` first, and the function gets those of each micro-batch and its number; it must
    give the same result when a micro-batch is replayed. Unreadable messages go to ``<out_dir>/quarantine``, and
    ``<out_dir>/metrics`` has one row per micro-batch. Checkpoints under ``<out_dir>`` let a restarted run
    continue without loss or duplicates.
    """
    spark = messages.sparkSession
    rule = Rule(cameras if callable(cameras) else lambda: cameras, limit_changes, cam_a, cam_b, cam_c, max_gap, watermark)
    query = _trigger(
        parse_event_messages(messages).writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/violations").foreachBatch(
            lambda df, number: _detect_batch(df, number, out_dir, rule, store_batch)
        ),
        trigger,
    ).start()
    names = ("violations", "quarantine", "metrics", "readings", "late_readings")
    run = StreamRun(tables={name: f"{out_dir}/{name}" for name in names})
    if trigger is None:
        query.awaitTermination()
        _collect_progress(run, [query])
        metrics = read_if_present(spark, run.tables["metrics"])
        if metrics is not None:
            run.dropped_by_watermark = metrics.agg(F.sum("dropped_readings")).first()[0]
    return run


def violations_table(spark: SparkSession, table: str) -> DataFrame:
    """The appended flat violations, without the micro-batch folder column."""
    df = read_if_present(spark, table)
    if df is None:
        from speedwatch.functions.schemas import FLAT_VIOLATION_COLUMNS

        return spark.createDataFrame([], violation_schema()).select(*FLAT_VIOLATION_COLUMNS)
    return df.select(*VIOLATION_COLUMNS)


def violation_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("violation_id", T.StringType()),
            T.StructField("car_plate", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("camera_id_start", T.IntegerType()),
            T.StructField("camera_id_end", T.IntegerType()),
            T.StructField("timestamp_start", T.TimestampType()),
            T.StructField("timestamp_end", T.TimestampType()),
            T.StructField("measured_speed", T.DoubleType()),
            T.StructField("speed_limit", T.IntegerType()),
            T.StructField("date", T.DateType()),
        ]
    )


INGEST_COLUMNS = ["event_id", "batch_id", "car_plate", "camera_id", "timestamp", "speed_reading", "topic",
                  "partition", "offset"]


def _ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    spark = batch.sparkSession
    write_batch(
        batch.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason",
                                                        F.to_date("message_timestamp").alias("day")),
        quarantine, batch_id, partition_by="day",
    )
    fresh = first_messages(batch, INGEST_COLUMNS).withColumn("date", F.to_date("timestamp")).checkpoint(eager=True)
    seen = earlier_batches(spark, table, batch_id, "date", touched_values(fresh, "date"))
    if seen is not None:
        fresh = fresh.join(seen.select("event_id"), "event_id", "left_anti")
    write_batch(fresh, table, batch_id)


def run_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    out_dir: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Decode camera messages into a deduplicated reading table partitioned by UTC date.

    Within a micro-batch the earliest message of an event_id counts; later micro-batches add
    only event_ids not seen before. Unreadable messages go to the quarantine with a reason.
    """
    parsed = parse_event_messages(stream_source(spark, source_dir, file_glob, max_files_per_trigger))
    table, quarantine = f"{out_dir}/readings", f"{out_dir}/quarantine"
    q = _trigger(
        parsed.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/readings").foreachBatch(
            lambda df, bid: _ingest_batch(df, bid, table, quarantine)
        ),
        trigger,
    ).start()
    run = StreamRun(tables={"readings": table, "quarantine": quarantine})
    if trigger is None:
        q.awaitTermination()
        _collect_progress(run, [q])
    return run


def _documents_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write a new version of each document that gains violations, and of no other."""
    new = batch.select(*VIOLATION_COLUMNS).checkpoint(eager=True)
    earlier = earlier_batches(batch.sparkSession, table, batch_id)
    rows = new
    if earlier is not None:
        old = latest_documents(earlier.where(in_values("date", touched_values(new, "date"))), BATCH_COLUMN)
        rows = new.unionByName(same_plate_days(explode_documents(old), new).select(*VIOLATION_COLUMNS)).distinct()
    daily_documents(rows).write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def run_stream_documents(
    spark: SparkSession,
    violations_dir: str,
    out_dir: str,
    trigger: str | None = None,
) -> StreamRun:
    """Keep daily documents current from the appended violation table, read as a stream.

    Each micro-batch writes the documents it adds to anew, beside their earlier versions;
    ``latest_documents`` gives the current ones. A replay writes the same documents again.
    """
    from pyspark.sql import types as T

    schema = violation_schema().add(BATCH_COLUMN, T.IntegerType())
    stream = spark.readStream.schema(schema).parquet(violations_dir)
    table = f"{out_dir}/documents"
    q = _trigger(
        stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/documents").foreachBatch(
            lambda df, bid: _documents_batch(df, bid, table)
        ),
        trigger,
    ).start()
    run = StreamRun(tables={"documents": table})
    if trigger is None:
        q.awaitTermination()
        _collect_progress(run, [q])
    return run
