"""What the order of a plate's passages tells: plates in two places at once, and cameras that miss vehicles.

Both look only a bounded time ahead, so a plate's readings are cut into time slots that also hold copies
of what lies within the bound beyond them. A plate with very many readings spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.functions.times import interval_micros
from speedwatch.operators.detection import DEFAULT_MAX_GAP, camera_segments
from speedwatch.operators.dimension import bounded_broadcast

HOUR_MICROS = 3_600_000_000
SLOT_FACTOR = 8


def cloned_plates(readings: DataFrame, cameras: DataFrame, max_speed: float = 250.0) -> DataFrame:
    """Successive readings of one plate at two places that no car reaches so fast.

    Each reading is compared with the plate's next one by time, then event id. ``needed_speed`` is
    null where both have the same time. Readings without a plate or at unknown cameras are left out.
    """
    ends = cameras.agg(F.min("position"), F.max("position")).first()
    if ends[0] is None:
        ends = (0.0, 0.0)
    # Readings further apart in time than this could be of one car, wherever they are.
    reach = int((ends[1] - ends[0]) / max_speed * HOUR_MICROS) + 2
    width = SLOT_FACTOR * reach
    us = F.unix_micros("timestamp")
    slot = F.floor(us / F.lit(width)).cast("bigint")
    near_start = us - slot * F.lit(width) <= reach
    places = bounded_broadcast(cameras.select(F.col("camera_id").cast("int").alias("camera_id"), F.col("position").cast("double").alias("position")))
    placed = (
        readings.where("car_plate is not null and timestamp is not null").join(places, "camera_id")
        .select("car_plate", "event_id", "camera_id", "timestamp", "position", us.alias("us"), slot.alias("own"),
                F.explode(F.when(near_start, F.array(slot, slot - 1)).otherwise(F.array(slot))).alias("slot"))
    )
    order = Window.partitionBy("car_plate", "slot").orderBy("us", "event_id")
    after = F.lead(F.struct("event_id", "camera_id", "timestamp", "position", "us")).over(order)
    pairs = placed.withColumn("after", after).where("slot = own and after is not null")
    apart = (F.col("after.us") - F.col("us")).cast("double")
    return pairs.select(
        "car_plate", F.col("event_id").alias("event_id_first"), F.col("after.event_id").alias("event_id_next"),
        F.col("camera_id").alias("camera_id_first"), F.col("after.camera_id").alias("camera_id_next"),
        F.col("timestamp").alias("timestamp_first"), F.col("after.timestamp").alias("timestamp_next"),
        F.abs(F.col("after.position") - F.col("position")).alias("distance_km"), apart.alias("apart"),
    ).withColumn("needed_speed", F.when(F.col("apart") > 0, F.col("distance_km") / (F.col("apart") / HOUR_MICROS))).where(
        (F.col("distance_km") > 0) & ((F.col("apart") == 0) | (F.col("needed_speed") > max_speed))
    ).drop("apart")


def missed_passages(readings: DataFrame, cameras: DataFrame, max_gap: str | dt.timedelta = DEFAULT_MAX_GAP) -> DataFrame:
    """Per camera and UTC day, the vehicles seen before and after the camera but not at it.

    A passage is any pair of readings of one plate at the previous and the next camera, at most two
    bounds apart. Passages are counted by running counts, never listed: of the earlier readings within reach
    of a later one, those before the last reading at the camera itself are not missed.
    """
    reach = 2 * interval_micros(max_gap)
    width = SLOT_FACTOR * reach
    segments = camera_segments(cameras).select("camera_id_start", "camera_id_end")
    before = segments.select(F.col("camera_id_start").alias("first"), F.col("camera_id_end").alias("middle"))
    after = segments.select(F.col("camera_id_start").alias("middle"), F.col("camera_id_end").alias("last"))
    triples = before.join(after, "middle")
    roles = triples.select("middle", F.inline(F.array(*(F.struct(F.col(c).alias("camera_id"), F.lit(k).alias("role")) for k, c in enumerate(("first", "middle", "last"))))))
    us = F.unix_micros("timestamp")
    slot = F.floor(us / F.lit(width)).cast("bigint")
    near_end = us - slot * F.lit(width) >= width - reach
    placed = (
        readings.where("car_plate is not null and timestamp is not null").join(bounded_broadcast(roles), "camera_id")
        .select("car_plate", "middle", "role", us.alias("us"), slot.alias("own"), F.to_date("timestamp").alias("date"),
                F.explode(F.when(near_end, F.array(slot, slot + 1)).otherwise(F.array(slot))).alias("slot"))
    )
    plate = Window.partitionBy("car_plate", "middle", "slot").orderBy("us")
    starts = F.count_if(F.col("role") == 0)
    up_to_now = plate.rangeBetween(Window.unboundedPreceding, 0)
    counted = (
        placed.withColumn("earlier", starts.over(plate.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("in_reach", starts.over(plate.rangeBetween(-reach, -1)))
        .withColumn("so_far", starts.over(up_to_now))
        .withColumn("seen", F.coalesce(F.max(F.when(F.col("role") == 1, F.col("so_far"))).over(up_to_now), F.lit(0)))
        .where("role = 2 and slot = own and in_reach > 0")
    )
    missed = F.least("in_reach", F.greatest(F.col("earlier") - F.col("seen"), F.lit(0)))
    return counted.groupBy(F.col("middle").alias("camera_id"), "date").agg(F.sum("in_reach").alias("passages"), F.sum(missed).alias("missed")).withColumn(
        "missed_share", F.col("missed") / F.col("passages")
    )
