"""The vehicle dimension and the historic violation load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.operators.series import greatest_before
from speedwatch.sources.registry import parsed_history, parsed_registrations

# How much of one plate's lines, or of its time, one task scans at once.
BLOCK_LINES = 1_000_000
HOUR_MICROS = 3_600_000_000


def latest_vehicles(vehicle: DataFrame) -> DataFrame:
    """One row per plate with its newest valid registration; the smallest record_no wins ties.

    ``max_by`` with a (time, -record_no) key aggregates partially before the shuffle, so a
    plate with very many lines costs no more than any other.
    """
    valid = parsed_registrations(vehicle).where("valid")
    best = F.max_by(
        F.struct("owner_name", "owner_addr", "vehicle_type", "registration_ts"),
        F.struct("registration_ts", -F.col("record_no")),
    )
    return valid.groupBy("car_plate").agg(best.alias("v")).select(
        "car_plate",
        "v.owner_name",
        "v.owner_addr",
        "v.vehicle_type",
        F.col("v.registration_ts").alias("registration_date"),
    )


def invalid_registrations(vehicle: DataFrame) -> DataFrame:
    """The quarantine of a vehicle load: lines whose registration time is not valid."""
    return parsed_registrations(vehicle).where(~F.col("valid")).drop("valid", "registration_ts").withColumn(
        "reason", F.lit("invalid registration_date")
    )


def registration_changes(vehicle: DataFrame) -> DataFrame:
    """Classify each valid line, in record_no order, as insert, update or ignored.

    An update is strictly newer than every earlier line of the plate.
    """
    valid = parsed_registrations(vehicle).where("valid").select("record_no", "car_plate", "registration_ts")
    lines = greatest_before(valid, "record_no", "registration_ts", BLOCK_LINES, key="car_plate")
    change = (
        F.when(F.col("before").isNull(), F.lit("insert"))
        .when(F.col("registration_ts") > F.col("before"), F.lit("update"))
        .otherwise(F.lit("ignored"))
    )
    return lines.select(
        "record_no", "car_plate", F.col("registration_ts").alias("registration_date"), change.alias("change")
    )


def violation_notices(violations: DataFrame, vehicle: DataFrame) -> DataFrame:
    """One notice per plate, day and holder, for whoever was registered when the violation happened.

    The holder is the newest valid registration not after the violation's start; the smallest
    record_no wins ties. Violations before any registration give a notice without a holder.
    """
    lines = parsed_registrations(vehicle).where("valid")
    holder = F.struct(
        "registration_ts", (-F.col("record_no")).alias("precedence"), "record_no", "owner_name", "owner_addr"
    )
    registered = lines.select("car_plate", F.unix_micros("registration_ts").alias("at"), holder.alias("holder"))
    # One microsecond later, so that a registration at the very start of a violation comes before it.
    flagged = violations.where(F.col("car_plate").isNotNull()).withColumn("at", F.unix_micros("timestamp_start") + 1)
    points = registered.unionByName(flagged.select("car_plate", "at"), allowMissingColumns=True)
    holders = greatest_before(points, "at", "holder", HOUR_MICROS, key="car_plate").select("car_plate", "at", "before")
    return (
        flagged.join(holders, ["car_plate", "at"], "left")
        .groupBy(
            "car_plate", "date", "before.record_no", "before.owner_name", "before.owner_addr",
            F.col("before.registration_ts").alias("registration_date"),
        )
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.min("timestamp_start").alias("first_start"),
            F.max("measured_speed").alias("max_speed"),
        )
    )


def load_audit(vehicle: DataFrame) -> DataFrame:
    """Counts of one load: rows read and invalid, plates added, updates applied, rows ignored.

    The line counts and the change counts are one aggregate over the union of both inputs.
    """
    zero = F.lit(0)
    lines = parsed_registrations(vehicle).select(
        F.lit(1).alias("r"), (~F.col("valid")).cast("int").alias("i"), zero.alias("a"), zero.alias("u"),
        zero.alias("g"),
    )
    ch = F.col("change")
    changes = registration_changes(vehicle).select(
        zero.alias("r"), zero.alias("i"), (ch == "insert").cast("int").alias("a"),
        (ch == "update").cast("int").alias("u"), (ch == "ignored").cast("int").alias("g"),
    )
    return lines.unionByName(changes).agg(
        F.sum("r").cast("bigint").alias("rows_read"),
        F.sum("i").cast("bigint").alias("rows_invalid"),
        F.sum("a").cast("bigint").alias("plates_added"),
        F.sum("u").cast("bigint").alias("updates_applied"),
        F.sum("g").cast("bigint").alias("rows_ignored"),
    )


HISTORIC_COLUMNS = [
    "violation_id",
    "car_plate",
    "type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "measured_speed",
    "speed_limit",
    "date",
]


def historic_violations(violation_history: DataFrame) -> DataFrame:
    """Usable past violations as ``average`` violations dated by their start, each once."""
    p = parsed_history(violation_history).where(F.col("reason").isNull())
    return (
        p.select(
            "violation_id",
            "car_plate",
            F.lit("average").alias("type"),
            "camera_id_start",
            "camera_id_end",
            "timestamp_start",
            "timestamp_end",
            "measured_speed",
            F.lit(None).cast("int").alias("speed_limit"),
            F.to_date("timestamp_start").alias("date"),
        )
        .dropDuplicates()
    )


def historic_quarantine(violation_history: DataFrame) -> DataFrame:
    """Past violations set aside, with the reason and the original text."""
    return parsed_history(violation_history).where(F.col("reason").isNotNull()).select(
        "violation_id", "reason", *[c for c in parsed_history(violation_history).columns if c.startswith("raw_")]
    )
