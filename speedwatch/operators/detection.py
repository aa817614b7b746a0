"""Point-to-point speed detection.

A plate read at camera A and then at camera B within the bound forms a segment; A, B and C
in turn form a journey. Spot readings strictly above their camera's limit and segments whose
mean of the two spot speeds is strictly above the end camera's limit are violations.

The interval joins are equi-joins on ``(car_plate, slot)`` where ``slot`` divides the start
time into slots a few bounds wide, and an end-side reading close to its slot's start is also
offered to the slot before. Every pair within the bound meets in exactly one slot, and a
plate with very many readings (a placeholder such as ``NOREAD``) spreads over many tasks
instead of one, since the residual time test only compares readings in neighbouring slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedwatch.functions.ids import violation_id
from speedwatch.functions.speeding import over_limit
from speedwatch.functions.times import interval_literal, interval_micros
from speedwatch.operators.dimension import bounded_broadcast

DEFAULT_MAX_GAP = "10 minutes"


def readings_with_limit(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Each reading with its camera's limit (null if unknown) and the spot-speed flag."""
    limits = bounded_broadcast(cameras.select(F.col("camera_id").cast("int"), F.col("speed_limit").cast("int")))
    return readings.join(limits, "camera_id", "left").withColumn(
        "speed_flag_instant", over_limit("speed_reading", "speed_limit")
    )


def readings_with_limit_in_force(readings: DataFrame, cameras: DataFrame, changes: DataFrame) -> DataFrame:
    """Each reading with the limit that held at its camera when the vehicle passed, and the spot-speed flag.

    ``changes`` (``change_id``, ``camera_id``, ``valid_from``, ``speed_limit``) hold from ``valid_from`` to the
    camera's next change; of several for one instant the greatest ``change_id`` counts. Before the first
    change, and where a change gives no limit, the camera's own limit holds.
    """
    last = (
        changes.groupBy(F.col("camera_id").cast("int").alias("camera_id"), F.col("valid_from").alias("_from"))
        .agg(F.max(F.struct("change_id", "speed_limit")).getField("speed_limit").cast("int").alias("_changed"))
        .withColumn("_until", F.lead("_from").over(Window.partitionBy("camera_id").orderBy("_from")))
    )
    now = bounded_broadcast(last.withColumnRenamed("camera_id", "_camera"))
    at = F.col("timestamp")
    holds = (F.col("camera_id") == F.col("_camera")) & (at >= F.col("_from")) & (F.col("_until").isNull() | (at < F.col("_until")))
    limited = readings_with_limit(readings, cameras).join(now, holds, "left")
    limited = limited.withColumn("speed_limit", F.coalesce("_changed", "speed_limit")).drop("_camera", "_from", "_until", "_changed")
    return limited.withColumn("speed_flag_instant", over_limit("speed_reading", "speed_limit"))


SLOT_FACTOR = 4
# Wider, since a slot of journey steps also holds two bounds of readings on either side.
STEP_SLOT_FACTOR = 16


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_ts: str,
    right_ts: str,
    max_gap: str | dt.timedelta,
    key: str = "car_plate",
    slot_factor: int = SLOT_FACTOR,
) -> DataFrame:
    """Pairs with equal non-null ``key`` and ``left_ts < right_ts <= left_ts + max_gap``.

    Every matching pair is returned, not only the nearest. The equi-join key is ``key`` plus
    the time slot (``slot_factor`` bounds wide) of the left row; a right row is offered to its
    own slot and, only when it lies within one bound of its slot's start, to the slot before,
    so each pair meets exactly once and just ``1 / slot_factor`` of the right rows are
    shuffled twice. Column names of the two sides must not overlap except for ``key``.
    """
    gap_us = interval_micros(max_gap)
    width = gap_us * slot_factor
    lhs = left.where(F.col(key).isNotNull() & F.col(left_ts).isNotNull()).withColumn(
        "_slot", F.floor(F.unix_micros(left_ts) / F.lit(width)).cast("bigint")
    )
    r_us = F.unix_micros(right_ts)
    rslot = F.floor(r_us / F.lit(width)).cast("bigint")
    near_start = (r_us - rslot * F.lit(width)) < F.lit(gap_us)
    rhs = (
        right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull())
        .withColumnRenamed(key, "_rkey")
        .withColumn("_rslot", F.explode(F.when(near_start, F.array(rslot, rslot - 1)).otherwise(F.array(rslot))))
    )
    cond = (
        (F.col(key) == F.col("_rkey"))
        & (F.col("_slot") == F.col("_rslot"))
        & (F.col(right_ts) > F.col(left_ts))
        & (F.col(right_ts) <= F.col(left_ts) + interval_literal(max_gap))
    )
    kept = [key, *[c for c in left.columns if c != key], *[c for c in right.columns if c != key]]
    return lhs.join(rhs, cond, "inner").select(*kept)


def _role(limited: DataFrame, camera_id: int, suffix: str) -> DataFrame:
    return limited.where(F.col("camera_id") == camera_id).select(
        "car_plate",
        F.col("event_id").alias(f"event_id_{suffix}"),
        F.col("camera_id").alias(f"camera_id_{suffix}"),
        F.col("timestamp").alias(f"timestamp_{suffix}"),
        F.col("speed_reading").alias(f"speed_reading_{suffix}"),
        F.col("speed_limit").alias(f"speed_limit_{suffix}"),
        F.col("speed_flag_instant").alias(f"speed_flag_instant_{suffix}"),
    )


def _mean(a: str, b: str) -> Column:
    return (F.col(a) + F.col(b)) / F.lit(2.0)


def segment_pairs(
    readings: DataFrame,
    cameras: DataFrame,
    cam_a: int = 1,
    cam_b: int = 2,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Every pair of one plate's readings at ``cam_a`` then ``cam_b`` within the bound."""
    limited = readings_with_limit(readings, cameras)
    pairs = interval_join(_role(limited, cam_a, "a"), _role(limited, cam_b, "b"), "timestamp_a", "timestamp_b", max_gap)
    return pairs.withColumn("avg_speed_reading", _mean("speed_reading_a", "speed_reading_b")).withColumn(
        "speed_flag_average", over_limit("avg_speed_reading", "speed_limit_b")
    )


JOURNEY_COLUMNS = [
    "car_plate",
    *[f"{c}_{x}" for x in "abc" for c in ("event_id", "camera_id", "timestamp", "speed_reading", "speed_flag_instant")],
    "avg_speed_reading_ab",
    "speed_flag_average_ab",
    "avg_speed_reading_bc",
    "speed_flag_average_bc",
]


def journeys(
    readings: DataFrame,
    cameras: DataFrame,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
    keep_limits: bool = False,
) -> DataFrame:
    """Every A, B, C reading triple of one plate, each step within the bound, with five flags."""
    limited = readings_with_limit(readings, cameras)
    ab = interval_join(_role(limited, cam_a, "a"), _role(limited, cam_b, "b"), "timestamp_a", "timestamp_b", max_gap)
    abc = interval_join(ab, _role(limited, cam_c, "c"), "timestamp_b", "timestamp_c", max_gap)
    out = (
        abc.withColumn("avg_speed_reading_ab", _mean("speed_reading_a", "speed_reading_b"))
        .withColumn("speed_flag_average_ab", over_limit("avg_speed_reading_ab", "speed_limit_b"))
        .withColumn("avg_speed_reading_bc", _mean("speed_reading_b", "speed_reading_c"))
        .withColumn("speed_flag_average_bc", over_limit("avg_speed_reading_bc", "speed_limit_c"))
    )
    limits = ["speed_limit_a", "speed_limit_b", "speed_limit_c"] if keep_limits else []
    return out.select(*JOURNEY_COLUMNS, *limits)


def _violation(flag: str, vtype: str, start: str, end: str | None, speed: str, limit: str) -> Column:
    return F.when(
        F.col(flag),
        F.struct(
            F.lit(vtype).alias("type"),
            F.col(f"camera_id_{start}").alias("camera_id_start"),
            (F.col(f"camera_id_{end}") if end else F.lit(None).cast("int")).alias("camera_id_end"),
            F.col(f"timestamp_{start}").alias("timestamp_start"),
            (F.col(f"timestamp_{end}") if end else F.lit(None).cast("timestamp")).alias("timestamp_end"),
            F.col(speed).alias("measured_speed"),
            F.col(limit).alias("speed_limit"),
        ),
    )


def with_violation_id_and_date(df: DataFrame) -> DataFrame:
    """Add the content-derived id and the UTC day: the end time's for average violations."""
    return df.withColumn(
        "violation_id",
        violation_id(
            F.col("car_plate"),
            F.col("type"),
            F.col("camera_id_start"),
            F.col("camera_id_end"),
            F.col("timestamp_start"),
            F.col("timestamp_end"),
            F.col("measured_speed"),
        ),
    ).withColumn(
        "date",
        F.to_date(F.when(F.col("type") == "average", F.col("timestamp_end")).otherwise(F.col("timestamp_start"))),
    )


VIOLATION_COLUMNS = [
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


def journey_violations(journey_rows: DataFrame) -> DataFrame:
    """Unpivot each journey's true flags into typed violations, one row per journey and flag.

    Needs the journeys with their limits (``journeys(..., keep_limits=True)``).
    """
    candidates = F.array(
        _violation("speed_flag_instant_a", "instantaneous", "a", None, "speed_reading_a", "speed_limit_a"),
        _violation("speed_flag_instant_b", "instantaneous", "b", None, "speed_reading_b", "speed_limit_b"),
        _violation("speed_flag_instant_c", "instantaneous", "c", None, "speed_reading_c", "speed_limit_c"),
        _violation("speed_flag_average_ab", "average", "a", "b", "avg_speed_reading_ab", "speed_limit_b"),
        _violation("speed_flag_average_bc", "average", "b", "c", "avg_speed_reading_bc", "speed_limit_c"),
    )
    flat = journey_rows.select(
        "event_id_a",
        "event_id_b",
        "event_id_c",
        "car_plate",
        F.explode(F.filter(candidates, lambda v: v.isNotNull())).alias("v"),
    ).select("event_id_a", "event_id_b", "event_id_c", "car_plate", "v.*")
    return with_violation_id_and_date(flat)


def distinct_violations(violations: DataFrame) -> DataFrame:
    """One row per distinct violation.

    The id is derived from the content, so distinct rows are distinct ids; ``distinct`` on
    all columns is a hash aggregate, cheaper than keeping the first row per id.
    """
    return violations.select(*VIOLATION_COLUMNS).distinct()


def journey_steps(
    limited: DataFrame, cam_a: int, cam_b: int, cam_c: int, max_gap: str | dt.timedelta = DEFAULT_MAX_GAP
) -> DataFrame:
    """Readings at the three cameras as steps 0, 1 and 2 of a journey, and what surrounds each.

    ``led_to`` says that the steps before this one exist, each within the bound of the next;
    ``goes_on`` says the same of the steps after it. A reading is part of a journey if both hold.
    Running extremes over a plate's time slot answer this without building pairs; slots also
    get copies of the readings up to two bounds outside them.
    """
    gap = interval_micros(max_gap)
    width = gap * STEP_SLOT_FACTOR
    us = F.unix_micros("timestamp")
    slot = F.floor(us / F.lit(width)).cast("bigint")
    into = us - slot * F.lit(width)
    steps = F.array(*(F.when(F.col("camera_id") == cam, F.lit(k)) for k, cam in enumerate((cam_a, cam_b, cam_c))))
    slots = F.array(slot, F.when(into < 2 * gap, slot - 1), F.when(into >= width - 2 * gap, slot + 1))
    placed = (
        limited.where(F.col("car_plate").isNotNull() & F.col("timestamp").isNotNull() & F.col("camera_id").isin(cam_a, cam_b, cam_c))
        .select("*", us.alias("_us"), slot.alias("_own"), F.explode(F.array_compact(steps)).alias("step"))
        .withColumn("_slot", F.explode(F.array_compact(slots)))
    )
    # At equal times the later step comes first, so that only strictly earlier readings lead to it.
    by = Window.partitionBy("car_plate", "_slot")
    earlier = by.orderBy("_us", F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    later = by.orderBy(F.desc("_us"), "step").rowsBetween(Window.unboundedPreceding, -1)
    step, at = F.col("step"), F.col("_us")
    from_a = at - F.max(F.when(step == 0, at)).over(earlier) <= gap
    from_b = at - F.max(F.when((step == 1) & F.col("_from_a"), at)).over(earlier) <= gap
    to_c = F.min(F.when(step == 2, at)).over(later) - at <= gap
    to_b = F.min(F.when((step == 1) & F.col("_to_c"), at)).over(later) - at <= gap
    either = lambda outer, middle, last: F.when(step == outer, True).when(step == 1, F.col(middle)).otherwise(F.col(last))
    return (
        placed.withColumn("_from_a", from_a).withColumn("_from_b", from_b)
        .withColumn("_to_c", to_c).withColumn("_to_b", to_b)
        .where("_slot = _own")
        .withColumn("led_to", F.coalesce(either(0, "_from_a", "_from_b"), F.lit(False)))
        .withColumn("goes_on", F.coalesce(either(2, "_to_c", "_to_b"), F.lit(False)))
        .drop("_us", "_own", "_slot", "_from_a", "_from_b", "_to_c", "_to_b")
    )


def detect_violations(
    readings: DataFrame,
    cameras: DataFrame,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Every distinct spot and average violation over all complete A, B, C journeys."""
    return violations_of(readings_with_limit(readings, cameras), cam_a, cam_b, cam_c, max_gap)


def violations_of(
    limited: DataFrame,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Violations over all complete journeys of readings that already have their limit.

    The journeys themselves are never listed: spot violations are the speeding readings that are
    part of one, and average violations come from the A, B and B, C pairs that one contains.
    """
    steps = journey_steps(limited, cam_a, cam_b, cam_c, max_gap)
    spot = steps.where("led_to and goes_on and speed_flag_instant").select(
        "car_plate",
        F.lit("instantaneous").alias("type"),
        F.col("camera_id").alias("camera_id_start"),
        F.lit(None).cast("int").alias("camera_id_end"),
        F.col("timestamp").alias("timestamp_start"),
        F.lit(None).cast("timestamp").alias("timestamp_end"),
        F.col("speed_reading").alias("measured_speed"),
        "speed_limit",
    )
    leg = lambda first: F.struct("car_plate", (F.col("step") - first).alias("leg")).alias("leg")
    start = steps.where("step < 2 and led_to").select(
        leg(0), F.col("camera_id").alias("camera_id_start"), F.col("timestamp").alias("timestamp_start"), F.col("speed_reading").alias("speed_start")
    )
    end = steps.where("step > 0 and goes_on").select(
        leg(1), F.col("camera_id").alias("camera_id_end"), F.col("timestamp").alias("timestamp_end"), F.col("speed_reading").alias("speed_end"), "speed_limit"
    )
    average = (
        interval_join(start, end, "timestamp_start", "timestamp_end", max_gap, key="leg")
        .withColumn("measured_speed", _mean("speed_start", "speed_end"))
        .where(over_limit("measured_speed", "speed_limit"))
        .select("leg.car_plate", F.lit("average").alias("type"), *spot.columns[2:])
    )
    found = spot.unionByName(average).distinct()
    return with_violation_id_and_date(found).select(*VIOLATION_COLUMNS)


def rejudge_violations(readings: DataFrame, cameras: DataFrame, changes: DataFrame, **params) -> DataFrame:
    """Violations by each camera's own limit and by the limits in force, compared.

    ``outcome`` is withdrawn, added or kept. Both limits are those of the camera and time that decide: the
    end of an average violation, else the reading's.
    """
    keys = ["car_plate", "type", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end", "measured_speed", "date"]
    before = violations_of(readings_with_limit(readings, cameras), **params).select(*keys, F.lit(1).alias("held"))
    after = violations_of(readings_with_limit_in_force(readings, cameras, changes), **params).select(*keys, F.lit(2).alias("held"))
    judged = before.unionByName(after).groupBy(*keys).agg(F.sum("held").alias("held"))
    decisive = judged.withColumns({
        "camera_id": F.coalesce("camera_id_end", "camera_id_start"),
        "timestamp": F.coalesce("timestamp_end", "timestamp_start"),
        "speed_reading": F.col("measured_speed"),
    })
    own = readings_with_limit(decisive, cameras).withColumnRenamed("speed_limit", "limit_before").drop("speed_flag_instant")
    both = readings_with_limit_in_force(own, cameras, changes)
    outcome = F.element_at(F.array(F.lit("withdrawn"), F.lit("added"), F.lit("kept")), F.col("held").cast("int"))
    return both.select(*keys, outcome.alias("outcome"), "limit_before", F.col("speed_limit").alias("limit_after"))


def compliant_journeys(journey_rows: DataFrame) -> DataFrame:
    """Journeys with all five flags false; they produce no violation and are not stored."""
    flags = [
        "speed_flag_instant_a",
        "speed_flag_instant_b",
        "speed_flag_instant_c",
        "speed_flag_average_ab",
        "speed_flag_average_bc",
    ]
    clean = ~F.greatest(*[F.col(f) for f in flags])
    return journey_rows.where(clean).select(
        "event_id_a", "event_id_b", "event_id_c", "car_plate", "timestamp_a", "timestamp_c"
    )


def camera_segments(cameras: DataFrame) -> DataFrame:
    """Each camera's next camera downstream by position (ties by id), with length and limit.

    The dimension is small; its window runs in one task by design.
    """
    w = Window.orderBy("position", "camera_id")
    nxt = cameras.select(
        F.col("camera_id").cast("int").alias("camera_id_start"),
        F.lead("camera_id").over(w).cast("int").alias("camera_id_end"),
        (F.lead("position").over(w) - F.col("position")).cast("double").alias("distance_km"),
        F.lead("speed_limit").over(w).cast("int").alias("speed_limit"),
        F.col("position").cast("double").alias("pos_start"),
        F.lead("position").over(w).cast("double").alias("pos_end"),
    )
    return nxt.where(F.col("camera_id_end").isNotNull())


def adjacent_pairs(
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Pairs of one plate's readings x, y where y's camera follows x's, within the bound.

    Columns carry ``_x`` and ``_y`` suffixes, plus the segment's length and end limit.
    """
    segs = bounded_broadcast(camera_segments(cameras))
    x = readings.join(segs, readings["camera_id"] == segs["camera_id_start"], "inner").select(
        "car_plate",
        F.col("event_id").alias("event_id_x"),
        F.col("camera_id").alias("camera_id_x"),
        F.col("camera_id_end").alias("next_camera_x"),
        F.col("timestamp").alias("timestamp_x"),
        F.col("speed_reading").alias("speed_reading_x"),
        F.col("pos_start").alias("pos_x"),
        F.col("pos_end").alias("pos_next_x"),
        F.col("speed_limit").alias("speed_limit_next_x"),
    )
    y = readings.select(
        "car_plate",
        F.col("event_id").alias("event_id_y"),
        F.col("camera_id").alias("camera_id_y"),
        F.col("timestamp").alias("timestamp_y"),
        F.col("speed_reading").alias("speed_reading_y"),
    )
    pairs = interval_join(x, y, "timestamp_x", "timestamp_y", max_gap)
    return pairs.where(F.col("camera_id_y") == F.col("next_camera_x")).select(
        "car_plate",
        "event_id_x",
        "camera_id_x",
        "timestamp_x",
        "speed_reading_x",
        "event_id_y",
        "camera_id_y",
        "timestamp_y",
        "speed_reading_y",
        F.col("speed_limit_next_x").alias("speed_limit_y"),
        (F.col("pos_next_x") - F.col("pos_x")).alias("distance_km"),
    )


def detect_violations_by_rule(
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Every speeding reading at a known camera and every speeding adjacent segment, distinct.

    No complete journey is needed: a speeder who leaves the road after one segment, or
    is read by a single camera, is still reported.
    """
    limited = readings_with_limit(readings, cameras)
    spot = limited.where(F.col("speed_flag_instant")).select(
        "car_plate",
        F.lit("instantaneous").alias("type"),
        F.col("camera_id").alias("camera_id_start"),
        F.lit(None).cast("int").alias("camera_id_end"),
        F.col("timestamp").alias("timestamp_start"),
        F.lit(None).cast("timestamp").alias("timestamp_end"),
        F.col("speed_reading").alias("measured_speed"),
        F.col("speed_limit"),
    )
    pairs = adjacent_pairs(readings, cameras, max_gap).withColumn(
        "mean", _mean("speed_reading_x", "speed_reading_y")
    )
    seg = pairs.where(over_limit("mean", "speed_limit_y")).select(
        "car_plate",
        F.lit("average").alias("type"),
        F.col("camera_id_x").alias("camera_id_start"),
        F.col("camera_id_y").alias("camera_id_end"),
        F.col("timestamp_x").alias("timestamp_start"),
        F.col("timestamp_y").alias("timestamp_end"),
        F.col("mean").alias("measured_speed"),
        F.col("speed_limit_y").alias("speed_limit"),
    )
    return distinct_violations(with_violation_id_and_date(spot.unionByName(seg)))


def _travel_speed() -> Column:
    """Distance over travel time of an adjacent pair, in km/h.

    A filter on it may be tested before the pair's order is, so readings at one instant must not fail.
    """
    micros = F.unix_micros("timestamp_y") - F.unix_micros("timestamp_x")
    return F.try_divide(F.abs(F.col("distance_km")) * F.lit(3_600_000_000.0), micros.cast("double"))


def segment_travel_speed(
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """True average speed over each adjacent segment: distance over travel time, in km/h."""
    pairs = adjacent_pairs(readings, cameras, max_gap)
    speed = _travel_speed()
    return pairs.select(
        F.col("event_id_x").alias("event_id_start"),
        F.col("event_id_y").alias("event_id_end"),
        "car_plate",
        F.col("camera_id_x").alias("camera_id_start"),
        F.col("camera_id_y").alias("camera_id_end"),
        F.col("timestamp_x").alias("timestamp_start"),
        F.col("timestamp_y").alias("timestamp_end"),
        speed.alias("travel_speed"),
        F.col("speed_limit_y").alias("speed_limit"),
        over_limit(speed, "speed_limit_y").alias("over_limit"),
    )


def segment_travel_violations(
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Adjacent segments driven faster than the limit by distance over travel time, each once."""
    over = segment_travel_speed(readings, cameras, max_gap).where("over_limit")
    found = over.withColumn("type", F.lit("average")).withColumnRenamed("travel_speed", "measured_speed")
    return distinct_violations(with_violation_id_and_date(found))


def speed_rule_comparison(
    readings: DataFrame,
    cameras: DataFrame,
    max_gap: str | dt.timedelta = DEFAULT_MAX_GAP,
) -> DataFrame:
    """Passages per day and segment, and how many each speed rule catches.

    ``only_travel`` counts drivers who brake at the cameras: neither a spot speed nor the mean of both
    is over the limit, but the travel time is too short.
    """
    limits = bounded_broadcast(cameras.select(F.col("camera_id").cast("int").alias("camera_id_x"), F.col("speed_limit").alias("speed_limit_x")))
    caught = adjacent_pairs(readings, cameras, max_gap).join(limits, "camera_id_x", "left").select(
        F.to_date("timestamp_y").alias("date"),
        F.col("camera_id_x").alias("camera_id_start"),
        F.col("camera_id_y").alias("camera_id_end"),
        (over_limit("speed_reading_x", "speed_limit_x") | over_limit("speed_reading_y", "speed_limit_y")).alias("spot"),
        over_limit(_mean("speed_reading_x", "speed_reading_y"), "speed_limit_y").alias("mean"),
        over_limit(_travel_speed(), "speed_limit_y").alias("travel"),
    )
    return caught.groupBy("date", "camera_id_start", "camera_id_end").agg(
        F.count(F.lit(1)).alias("passages"),
        F.count_if("spot").alias("by_spot"),
        F.count_if("mean").alias("by_mean"),
        F.count_if("travel").alias("by_travel"),
        F.count_if(F.expr("travel and not spot and not mean")).alias("only_travel"),
    )
