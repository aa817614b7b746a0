"""Daily violation documents: one per plate and UTC day, derived from flat violations.

The flat violation table is the system of record; documents are grouped from it, merged
into by new detections, rebuilt from the change feed and queried by day, plate and time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.functions.schemas import VIOLATION_FIELDS, violation_struct
from speedwatch.operators.dimension import bounded_broadcast
from speedwatch.operators.series import with_series_index
from speedwatch.sources.feed import decode_documents, decode_violation_feed

CONTENT_KEY = ["type", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end", "measured_speed"]


def _keyed(v: Column) -> Column:
    """Wrap a violation struct with its sort key: start time, then id (nulls first)."""
    return F.struct(v.getField("timestamp_start").alias("k1"), v.getField("violation_id").alias("k2"), v.alias("v"))


def sorted_violations(arr: Column | str) -> Column:
    """The array ordered by timestamp_start, then violation_id, then the remaining fields,
    nulls first."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(F.array_sort(F.transform(arr, _keyed)), lambda x: x.getField("v"))


def _collected_sorted(collected: Column) -> Column:
    return F.transform(F.array_sort(collected), lambda x: x.getField("v"))


def daily_documents(violations: DataFrame) -> DataFrame:
    """One document per (car_plate, date) holding that day's violations, each once, in time order."""
    return violations.groupBy("car_plate", "date").agg(
        _collected_sorted(F.collect_set(_keyed(violation_struct()))).alias("violations"),
        F.max("measured_speed").alias("max_speed"),
    ).select(
        "car_plate",
        "date",
        "violations",
        F.size("violations").cast("int").alias("violation_count"),
        "max_speed",
    )


def latest_documents(versions: DataFrame, version: str = "version") -> DataFrame:
    """The current documents of a table that holds every version of each: those with the greatest ``version``.

    A document whose latest version is empty no longer exists. Filters on plate and date reach the files.
    """
    fields = ["violations", "violation_count", "max_speed"]
    latest = versions.groupBy("car_plate", "date").agg(F.max_by(F.struct(*fields), version).alias("latest"))
    return latest.select("car_plate", "date", *(f"latest.{f}" for f in fields)).where("violation_count > 0")


def same_plate_days(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows whose plate and date occur in ``changed``; null is a value like any other."""
    keys = changed.select(F.col("car_plate").alias("_plate"), F.col("date").alias("_date")).distinct()
    return rows.join(keys, F.col("car_plate").eqNullSafe(F.col("_plate")) & F.col("date").eqNullSafe(F.col("_date")), "left_semi")


def documents_by_source(stored: DataFrame) -> DataFrame:
    """One document per plate and date over all sources, with the number of violations from each.

    Takes the stored violations, which are distinct within a source. Rows that two sources agree on
    stay two, so that the counts add up.
    """
    return stored.groupBy("car_plate", "date").agg(
        _collected_sorted(F.collect_list(_keyed(violation_struct()))).alias("violations"),
        F.count_if(F.col("source") == "historic").cast("int").alias("historic"),
        F.count_if(F.col("source") == "live").cast("int").alias("live"),
        F.max("measured_speed").alias("max_speed"),
    )


def document_snapshot(feed: DataFrame) -> DataFrame:
    """Rebuild the store from its change feed: every distinct element ever published per document.

    Re-sent and older versions add nothing, whatever the message order. ``collect_set``
    deduplicates on each partition before the shuffle, so re-publication costs little.
    """
    docs = decode_documents(feed)
    return (
        docs.select("car_plate", "date", "published_at", F.explode_outer("violations").alias("e"))
        .groupBy("car_plate", "date")
        .agg(
            F.collect_set(F.when(F.col("e").isNotNull(), _keyed(F.col("e")))).alias("s"),
            F.max("published_at").alias("last_published"),
        )
        .select(
            "car_plate",
            "date",
            _collected_sorted(F.col("s")).alias("violations"),
            F.size("s").cast("int").alias("violation_count"),
            "last_published",
        )
    )


FLAT_DOCUMENT_COLUMNS = ["car_plate", "date", *VIOLATION_FIELDS]


def flatten_documents(feed: DataFrame) -> DataFrame:
    """One row per distinct embedded violation of the stored documents.

    Equal to exploding ``document_snapshot``, computed straight from the decoded elements so
    that no document array is ever built.
    """
    return decode_violation_feed(feed).select(*FLAT_DOCUMENT_COLUMNS).dropDuplicates()


def explode_documents(documents: DataFrame) -> DataFrame:
    """One row per element of each document's array, with its plate and date."""
    return documents.select("car_plate", "date", F.inline("violations"))


def union_violations(historic: DataFrame, live: DataFrame) -> DataFrame:
    """Historic and live violations as one flat set, each tagged with its source."""
    cols = ["violation_id", "car_plate", "type", "camera_id_start", "camera_id_end", "timestamp_start",
            "timestamp_end", "measured_speed", "speed_limit", "date"]
    return historic.select(F.lit("historic").alias("source"), *cols).unionByName(
        live.select(F.lit("live").alias("source"), *cols)
    )


def upsert_documents(stored: DataFrame, new_violations: DataFrame) -> DataFrame:
    """Merge new violations into stored documents, creating missing ones.

    A new violation is added unless its document already holds an element equal in type,
    cameras, times and measured speed; stored elements are never changed or removed. The
    test is a null-safe anti-join on the flat elements, so large documents cost a hash
    lookup per element rather than a scan of the array.
    """
    stored_flat = explode_documents(stored.select("car_plate", "date", "violations"))
    fresh = new_violations.select("car_plate", "date", *VIOLATION_FIELDS).dropDuplicates(
        ["car_plate", "date", *CONTENT_KEY]
    )
    keys = ["car_plate", "date", *CONTENT_KEY]
    s = stored_flat.select(*[F.col(c).alias(f"s_{c}") for c in keys])
    cond = [fresh[c].eqNullSafe(s[f"s_{c}"]) for c in keys]
    added = fresh.join(s, cond, "left_anti")
    grouped = added.groupBy("car_plate", "date").agg(
        _collected_sorted(F.collect_list(_keyed(violation_struct()))).alias("added_violations")
    )
    merged = stored.select("car_plate", "date", "violations").join(
        grouped, ["car_plate", "date"], "full_outer"
    )
    empty = F.array().cast(stored.schema["violations"].dataType)
    violations = F.concat(F.coalesce("violations", empty), F.coalesce("added_violations", empty))
    return merged.select(
        "car_plate",
        "date",
        violations.alias("violations"),
        F.size(violations).cast("int").alias("violation_count"),
        F.coalesce(F.size("added_violations"), F.lit(0)).cast("int").alias("added"),
    )


def first_start(arr: Column | str = "violations") -> Column:
    """Least non-null timestamp_start among the document's violations."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.array_min(F.transform(arr, lambda e: e.getField("timestamp_start")))


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    indexed = with_series_index(df, order, "_idx")
    return indexed.withColumn("position", F.col("_idx") + 1).drop("_idx").orderBy("position")


def sort_documents(snapshot: DataFrame) -> DataFrame:
    """Documents ordered by their earliest start time (nulls first), then plate and date."""
    docs = snapshot.select("car_plate", "date", first_start().alias("first_start"))
    order = [F.col("first_start").asc_nulls_first(), F.col("car_plate").asc_nulls_first(),
             F.col("date").asc_nulls_first()]
    return _ranked(docs, order)


def change_feed(snapshot: DataFrame, cursor: dt.datetime) -> DataFrame:
    """Documents holding any violation that starts strictly after ``cursor``, oldest first.

    Each qualifying document is sent whole, including its older violations.
    """
    c = F.lit(cursor).cast("timestamp")
    selected = snapshot.where(F.exists("violations", lambda e: e.getField("timestamp_start") > c)).select(
        "car_plate", "date", "violations", first_start().alias("first_start")
    )
    order = [F.col("first_start").asc_nulls_first(), F.col("car_plate").asc_nulls_first(),
             F.col("date").asc_nulls_first()]
    return _ranked(selected, order)


def next_cursor(snapshot: DataFrame, cursor: dt.datetime) -> DataFrame:
    """The relay's next cursor: the greatest per-document minimum start, never moving back."""
    c = F.lit(cursor).cast("timestamp")
    selected = snapshot.where(F.exists("violations", lambda e: e.getField("timestamp_start") > c))
    return selected.agg(
        F.greatest(c, F.max(first_start())).alias("next_cursor"),
        F.count(F.lit(1)).alias("documents"),
    )


def find_violations(
    flat: DataFrame,
    violation_id: str | None = None,
    car_plate: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    camera_id_start: int | None = None,
    camera_id_end: int | None = None,
) -> DataFrame:
    """Stored violations meeting every given parameter; a null parameter does not filter."""
    conds = []
    if violation_id is not None:
        conds.append(F.col("violation_id") == violation_id)
    if car_plate is not None:
        conds.append(F.col("car_plate") == car_plate)
    if date_from is not None:
        conds.append(F.col("date") >= F.lit(date_from))
    if date_to is not None:
        conds.append(F.col("date") <= F.lit(date_to))
    if camera_id_start is not None:
        conds.append(F.col("camera_id_start") == camera_id_start)
    if camera_id_end is not None:
        conds.append(F.col("camera_id_end") == camera_id_end)
    out = flat
    for c in conds:
        out = out.where(c)
    return out


def latest_document_per_plate(snapshot: DataFrame) -> DataFrame:
    """Each plate's document with the greatest date, with its violation count."""
    return (
        snapshot.where(F.col("date").isNotNull())
        .groupBy("car_plate")
        .agg(F.max_by(F.struct("date", "violation_count"), "date").alias("d"))
        .select("car_plate", "d.date", "d.violation_count")
    )


RETENTION_DAYS = 5 * 365


def apply_retention(violations: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Violations dated after ``as_of`` minus the retention period; older and undated rows go."""
    return violations.where(F.col("date") > F.date_sub(F.lit(as_of), days))


TOP_SPEED_TIES = ["car_plate", "timestamp_start", "type", "camera_id_start", "camera_id_end", "timestamp_end",
                  "source", "violation_id"]


def _top_speed_order() -> list[Column]:
    """Fastest first, then the remaining fields ascending with nulls first: a total order."""
    return [F.col("measured_speed").desc(), *[F.col(c).asc_nulls_first() for c in TOP_SPEED_TIES]]


def top_speeds_per_day(violations: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` fastest violations of each day.

    Two rounds: the top ``k`` of each (date, salt) slice first, then of each date over at
    most ``salt_buckets * k`` survivors, so one very busy day never lands whole in one task.
    """
    rows = violations.where(F.col("date").isNotNull() & F.col("measured_speed").isNotNull())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets))
    local = Window.partitionBy("date", "_salt").orderBy(*_top_speed_order())
    first = rows.withColumn("_salt", salt).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("date").orderBy(*_top_speed_order())
    ranked = first.drop("_salt", "_r").withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "date", "rank", "source", "violation_id", "car_plate", "type", "camera_id_start", "camera_id_end",
        "timestamp_start", "timestamp_end", "measured_speed",
    )


def _priority(violations: Column, threshold: int) -> Column:
    return F.when(violations > threshold, F.lit("high")).otherwise(F.lit("normal"))


def repeat_offenders(violations: DataFrame, threshold: int = 5) -> DataFrame:
    """Violations per plate, with 'high' priority for more than ``threshold``."""
    agg = (
        violations.where(F.col("car_plate").isNotNull())
        .groupBy("car_plate")
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("measured_speed").alias("max_speed"),
        )
    )
    return agg.withColumn("priority", _priority(F.col("violations"), threshold))


def repeat_offender_segments(violations: DataFrame, cameras: DataFrame, threshold: int = 5) -> DataFrame:
    """Average-speed violations per plate and directed pair of known cameras, ranked within the plate.

    The priority counts all of the plate's violations. Rows are counted per pair before anything is
    gathered by plate, so a plate has at most one row per type and pair there.
    """
    counts = (
        violations.where(F.col("car_plate").isNotNull())
        .groupBy("car_plate", "type", "camera_id_start", "camera_id_end")
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("priority", _priority(F.sum("violations").over(Window.partitionBy("car_plate")), threshold))
        .where(F.col("type") == "average")
    )
    for end in ("camera_id_start", "camera_id_end"):
        counts = counts.join(bounded_broadcast(cameras.select(F.col("camera_id").alias(end))), end, "left_semi")
    most_first = Window.partitionBy("car_plate").orderBy(F.desc("violations"))
    return counts.select(
        "car_plate", "camera_id_start", "camera_id_end", "violations",
        F.rank().over(most_first).cast("int").alias("rank"), "priority",
    )


TREND_GRAINS = ["hour", "day", "week", "month"]


def trend_by_period(violations: DataFrame) -> DataFrame:
    """Violation counts per hour, day, ISO week (from Monday) and month of the start time."""
    grains = F.array(
        *[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "timestamp_start").alias("bucket")) for g in TREND_GRAINS]
    )
    return (
        violations.where(F.col("timestamp_start").isNotNull())
        .select("type", "source", F.explode(grains).alias("g"))
        .groupBy(F.col("g.grain").alias("grain"), F.col("g.bucket").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.count_if(F.col("type") == "instantaneous").alias("instantaneous"),
            F.count_if(F.col("type") == "average").alias("average"),
            F.count_if(F.col("source") == "historic").alias("historic"),
        )
    )
