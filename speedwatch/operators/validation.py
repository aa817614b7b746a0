"""Rules that stored violations must keep, which the store itself does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.operators.dimension import bounded_broadcast
from speedwatch.operators.documents import FLAT_DOCUMENT_COLUMNS


def broken_rules(violations: DataFrame, cameras: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per violation and rule that it breaks: ``rule`` and the violation's own fields.

    ``type``: neither instantaneous nor average. ``end``: an end where there should be none, or none where
    there should be one. ``start``: no start time. ``id``: missing or shared. ``camera`` and ``vehicle``: missing
    or unknown. ``speed``: missing, or not above the limit.
    """
    known = bounded_broadcast(cameras.select(F.col("camera_id").alias("_camera"), F.lit(True).alias("_known")).distinct())
    start, end = (known.select(F.col("_camera").alias(f"_{k}"), F.col("_known").alias(f"_{k}_known")) for k in ("start", "end"))
    shared = violations.groupBy(F.col("violation_id").alias("_id")).agg(F.count("*").alias("_same")).where("_same > 1")
    plates = vehicles.select(F.col("car_plate").alias("_plate")).distinct().withColumn("_registered", F.lit(True))
    v = (
        violations.join(start, F.col("camera_id_start") == F.col("_start"), "left")
        .join(end, F.col("camera_id_end") == F.col("_end"), "left")
        .join(shared, F.col("violation_id") == F.col("_id"), "left")
        .join(plates, F.col("car_plate") == F.col("_plate"), "left")
    )
    rules = {
        "type": "coalesce(type not in ('instantaneous', 'average'), true)",
        "end": "(type = 'instantaneous' and (camera_id_end is not null or timestamp_end is not null))"
        " or (type = 'average' and (camera_id_end is null or timestamp_end is null))",
        "start": "timestamp_start is null",
        "id": "violation_id is null or _same is not null",
        "camera": "_start_known is null or (camera_id_end is not null and _end_known is null)",
        "vehicle": "_registered is null",
        "speed": "measured_speed is null or measured_speed <= speed_limit",
    }
    broken = F.array_compact(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items())))
    return v.select(F.explode(broken).alias("rule"), *FLAT_DOCUMENT_COLUMNS)
