"""Live views of the violation change feed: minute counts, count alerts and the speed monitor.

Each micro-batch of feed messages is flattened into distinct elements; only elements not
seen in earlier micro-batches are added, so a re-sent document counts once. Elements are
stored by UTC day of their start.

Minute counts are sums of what each micro-batch added; a replayed micro-batch replaces its own
part. A late element changes itself and what looks back at it: the next bucket, or the next ten
points. Only the days that hold those are written again, however long ago they were.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.operators import trends
from speedwatch.operators.documents import FLAT_DOCUMENT_COLUMNS
from speedwatch.sources.feed import decode_violation_feed
from speedwatch.streaming.detection import StreamRun, _collect_progress, _trigger
from speedwatch.streaming.sinks import (
    earlier_batches,
    overwrite_partitions,
    read_if_present,
    stream_source,
    touched_values,
    write_batch,
)

RETAINED_BUCKETS = 10
RETAINED_POINTS = 100
ROLLING_WINDOW = 10
CONTEXT_DAYS = 7
VIEWS = {
    "counts": ("minute_counts", "latest_buckets", "count_spikes"),
    "speeds": ("speed_monitor", "latest_speeds", "speed_summary", "speed_percentiles"),
}


def _fresh_elements(batch: DataFrame, batch_id: int, elements: str) -> DataFrame:
    """Elements of this micro-batch not stored by earlier ones, stored by start day.

    Equal elements have equal start times, so only the start days the batch touches are
    read for the comparison.
    """
    spark = batch.sparkSession
    fresh = (
        decode_violation_feed(batch).select(*FLAT_DOCUMENT_COLUMNS).dropDuplicates()
        .withColumn("day", F.to_date("timestamp_start"))
        .checkpoint(eager=True)
    )
    days = touched_values(fresh, "day")
    seen = earlier_batches(spark, elements, batch_id, "day", days)
    if seen is not None:
        keys = FLAT_DOCUMENT_COLUMNS
        s = seen.select(*[F.col(c).alias(f"s_{c}") for c in keys])
        fresh = fresh.join(s, [fresh[c].eqNullSafe(s[f"s_{c}"]) for c in keys], "left_anti")
    fresh = fresh.checkpoint(eager=True)
    write_batch(fresh, elements, batch_id, partition_by="day")
    return fresh


def _days_around(rows: DataFrame, days: list[date], lookback: int) -> tuple[list[date], list[date]]:
    """The days whose results change with the rows of ``days``, and all days needed to compute them.

    A row counts in the results of the ``lookback`` rows after it, so days are added on either side
    until they hold that many. Rows are counted in the weeks around ``days``, and on from there only
    where such a week holds too few. ``rows`` is partitioned by ``day``.
    """
    week = range(-CONTEXT_DAYS, CONTEXT_DAYS + 1)
    count = lambda condition: dict(rows.where(condition).groupBy("day").count().collect())
    held = count(F.col("day").isin(sorted({d + timedelta(k) for d in days for k in week})))
    in_week = lambda d, side: sum(held.get(d + timedelta(side * k), 0) for k in range(1, CONTEXT_DAYS + 1))
    sparse_after = [d for d in days if in_week(d, 1) < lookback]
    sparse_before = [d for d in days if in_week(d, -1) < lookback]
    if sparse_after:
        held |= count(F.col("day") > F.lit(min(sparse_after)))
    if sparse_before:
        held |= count(F.col("day") < F.lit(max(sparse_before)))
    known = sorted(held)

    def reached(side: list[date]) -> list[date]:
        rows_so_far, out = 0, []
        for d in side:
            if rows_so_far >= lookback:
                break
            rows_so_far += held[d]
            out.append(d)
        return out

    changed, needed = set(days), set(days)
    for d in days:
        changed.update(reached(known[bisect_right(known, d) :]))
        needed.update(reached(known[: bisect_left(known, d)][::-1]))
    return sorted(changed), sorted(changed | needed)


def _newest(df: DataFrame, day_col: str, newest_day, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (newest first): from the week up to ``newest_day`` when
    it holds enough rows, else from the whole table."""
    recent = df.where(F.col(day_col) >= F.date_sub(F.lit(newest_day), CONTEXT_DAYS))
    top = recent.orderBy(*order).limit(n).checkpoint(eager=True)
    if top.count() >= n:
        return top
    return df.orderBy(*order).limit(n)


def _previous_newest_day(spark: SparkSession, path: str, column: str):
    kept = read_if_present(spark, path)
    if kept is None:
        return None
    return kept.agg(F.max(F.to_date(column))).first()[0]


def _newest_day(spark: SparkSession, days: list[date], path: str, column: str) -> date:
    """The newest of ``days`` and of the days that the view at ``path`` holds."""
    return max([*days, *filter(None, [_previous_newest_day(spark, path, column)])])


def _refresh_counts(fresh: DataFrame, days: list[date], batch_id: int, out: str) -> None:
    """Minute counts, the newest buckets and the count alerts, after ``fresh`` elements of ``days``."""
    spark = fresh.sparkSession
    added = trends.violations_per_minute(fresh).withColumn("day", F.to_date("bucket"))
    write_batch(added, f"{out}/minute_additions", batch_id, partition_by="day")
    additions = spark.read.parquet(f"{out}/minute_additions").where(F.col("day").isin(days))
    counts = additions.groupBy("day", "bucket").agg(F.sum("violations").alias("violations"))
    overwrite_partitions(counts, f"{out}/minute_counts", "day")
    all_counts = spark.read.parquet(f"{out}/minute_counts")
    bucket_day = _newest_day(spark, days, f"{out}/latest_buckets", "bucket")
    newest = _newest(all_counts, "day", bucket_day, [F.col("bucket").desc()], RETAINED_BUCKETS)
    trends.latest_buckets(newest.select("bucket", "violations"), RETAINED_BUCKETS).checkpoint(eager=True).write.mode(
        "overwrite"
    ).parquet(f"{out}/latest_buckets")

    changed, needed = _days_around(all_counts, days, 1)
    spikes = trends.count_spikes(all_counts.where(F.col("day").isin(needed)).select("bucket", "violations"))
    spikes = spikes.withColumn("day", F.to_date("bucket")).where(F.col("day").isin(changed))
    overwrite_partitions(spikes, f"{out}/count_spikes", "day")


def _refresh_speeds(spark: SparkSession, days: list[date], out: str) -> None:
    """The speed monitor, and the newest speeds with their statistics, after new elements of ``days``."""
    points = spark.read.parquet(f"{out}/elements").where("timestamp_start is not null and measured_speed is not null")
    changed, needed = _days_around(points, days, ROLLING_WINDOW)
    monitor = trends.speed_monitor(trends.speed_points(points.where(F.col("day").isin(needed))), ROLLING_WINDOW)
    monitor = monitor.withColumn("day", F.to_date("timestamp_start")).where(F.col("day").isin(changed))
    overwrite_partitions(monitor, f"{out}/speed_monitor", "day")
    point_day = _newest_day(spark, days, f"{out}/latest_speeds", "timestamp_start")
    desc = [F.col(c).desc_nulls_last() for c in trends.SERIES_ORDER]
    newest = trends.speed_points(_newest(points, "day", point_day, desc, RETAINED_POINTS))
    kept = trends.latest_speeds(newest, RETAINED_POINTS).checkpoint(eager=True)
    kept.write.mode("overwrite").parquet(f"{out}/latest_speeds")
    trends.speed_summary(kept).write.mode("overwrite").parquet(f"{out}/speed_summary")
    trends.speed_percentiles(kept).write.mode("overwrite").parquet(f"{out}/speed_percentiles")


def _feed_batch(batch: DataFrame, batch_id: int, out: str, views: Collection[str]) -> None:
    fresh = _fresh_elements(batch, batch_id, f"{out}/elements")
    days = [d for d in touched_values(fresh, "day") if d is not None]
    if days and "counts" in views:
        _refresh_counts(fresh, days, batch_id, out)
    if days and "speeds" in views:
        _refresh_speeds(batch.sparkSession, days, out)


def run_feed_monitor(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    out_dir: str,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    views: Collection[str] = tuple(VIEWS),
) -> StreamRun:
    """Follow the change feed and keep its live tables under ``out_dir``.

    Besides ``elements`` (distinct violations) these are the tables of the chosen ``VIEWS``. One
    ``out_dir`` keeps the same views from its first run on, as each sees new elements only once.
    """
    feed = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    q = _trigger(
        feed.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/feed").foreachBatch(
            lambda df, bid: _feed_batch(df, bid, out_dir, views)
        ),
        trigger,
    ).start()
    names = ["elements", *(table for view in views for table in VIEWS[view])]
    run = StreamRun(tables={n: f"{out_dir}/{n}" for n in names})
    if trigger is None:
        q.awaitTermination()
        _collect_progress(run, [q])
    return run
