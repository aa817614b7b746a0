"""Jobs over the violation store: its change feed, documents, lookups and long-term views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.operators import detection as det
from speedwatch.operators import documents as docs
from speedwatch.operators import registry
from speedwatch.operators.forecast import forecast_violation_counts as _forecast
from speedwatch.operators.validation import broken_rules
from speedwatch.plans import inputs
from speedwatch.sources import feed as feed_codec

DEFAULT_CURSOR = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.date(2029, 3, 20)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.table(spark, tables_dir, "violation_feed")


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.detect_violations(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir))


def daily_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected violations grouped into one document per plate and UTC day."""
    return docs.daily_documents(_live(spark, tables_dir))


def document_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The violation store rebuilt from its change feed."""
    return docs.document_snapshot(_feed(spark, tables_dir))


def decode_violation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed message and embedded violation, dates unwrapped."""
    return feed_codec.decode_violation_feed(_feed(spark, tables_dir))


def flatten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct embedded violation of the stored documents."""
    return docs.flatten_documents(_feed(spark, tables_dir))


def load_historic_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past average-speed violations parsed from text, unusable rows set aside."""
    return registry.historic_violations(inputs.table(spark, tables_dir, "violation_history"))


def union_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historic and live violations as one flat set, tagged by source."""
    return docs.union_violations(load_historic_violations(spark, tables_dir), _live(spark, tables_dir))


def upsert_daily_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly detected violations merged into the stored documents."""
    return docs.upsert_documents(document_snapshot(spark, tables_dir), _live(spark, tables_dir))


def sort_embedded_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's violations ordered by start time, missing times first."""
    snap = document_snapshot(spark, tables_dir)
    return snap.select("car_plate", "date", docs.sorted_violations("violations").alias("violations"))


def sort_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents ordered by their earliest violation start."""
    return docs.sort_documents(document_snapshot(spark, tables_dir))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document as Extended JSON."""
    return feed_codec.encode_documents(document_snapshot(spark, tables_dir))


def scan_violations_by_day(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """The stored documents of one UTC day."""
    snap = document_snapshot(spark, tables_dir)
    return snap.where(F.col("date") == F.lit(day)).select("car_plate", "date", "violations", "violation_count")


def violation_change_feed(
    spark: SparkSession, tables_dir: str, cursor: dt.datetime = DEFAULT_CURSOR
) -> DataFrame:
    """Documents holding a violation that starts after the cursor, oldest first."""
    return docs.change_feed(document_snapshot(spark, tables_dir), cursor)


def feed_cursor(spark: SparkSession, tables_dir: str, cursor: dt.datetime = DEFAULT_CURSOR) -> DataFrame:
    """The relay's next cursor after one poll."""
    return docs.next_cursor(document_snapshot(spark, tables_dir), cursor)


def find_violations(
    spark: SparkSession,
    tables_dir: str,
    violation_id: str | None = None,
    car_plate: str | None = None,
    date_from: dt.date | None = dt.date(2026, 3, 9),
    date_to: dt.date | None = dt.date(2026, 3, 15),
    camera_id_start: int | None = 1,
    camera_id_end: int | None = None,
) -> DataFrame:
    """Stored violations by id, plate, date range, start camera or end camera."""
    return docs.find_violations(
        flatten_documents(spark, tables_dir), violation_id, car_plate, date_from, date_to, camera_id_start,
        camera_id_end,
    )


def latest_document_per_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's most recent daily document."""
    return docs.latest_document_per_plate(document_snapshot(spark, tables_dir))


def apply_retention(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Violations younger than the five-year retention period as of a day."""
    return docs.apply_retention(union_violations(spark, tables_dir), as_of)


def top_speeds_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k fastest violations of each day."""
    return docs.top_speeds_per_day(union_violations(spark, tables_dir), k)


def repeat_offenders(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Violations per vehicle, with repeat offenders marked high priority."""
    return docs.repeat_offenders(union_violations(spark, tables_dir), threshold)


def repeat_offender_segments(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """The camera pairs where each plate is flagged, most often first."""
    return docs.repeat_offender_segments(
        union_violations(spark, tables_dir), inputs.cameras(spark, tables_dir), threshold
    )


def violation_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice per plate, day and the owner registered at the time."""
    return registry.violation_notices(union_violations(spark, tables_dir), inputs.table(spark, tables_dir, "vehicle"))


def violation_trend_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per hour, day, ISO week and month over history and live data."""
    return docs.trend_by_period(union_violations(spark, tables_dir))


def forecast_violation_counts(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Hourly and daily violation forecasts from the seasonal profile of all violations."""
    return _forecast(union_violations(spark, tables_dir), horizon_days)


def violations_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected violations with the vehicle's current registration; unregistered plates keep nulls.

    The vehicle dimension is not assumed small: the planner (with adaptive execution)
    chooses the join strategy, and each plate has one row, so no violation is repeated.
    """
    vehicles = registry.latest_vehicles(inputs.table(spark, tables_dir, "vehicle"))
    return _live(spark, tables_dir).join(vehicles, "car_plate", "left").select(
        "violation_id", "car_plate", "type", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end",
        "measured_speed", "speed_limit", "date", "owner_name", "owner_addr", "vehicle_type", "registration_date",
    )


def validate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every breach of the data model's rules by a stored violation."""
    vehicles = registry.latest_vehicles(inputs.table(spark, tables_dir, "vehicle"))
    return broken_rules(flatten_documents(spark, tables_dir), inputs.cameras(spark, tables_dir), vehicles)
