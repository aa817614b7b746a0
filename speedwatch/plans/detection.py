"""Detection jobs over the camera readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedwatch.operators import detection as det
from speedwatch.operators import routes
from speedwatch.operators.dimension import bounded_broadcast
from speedwatch.plans import inputs
from speedwatch.sources.messages import parse_event_messages
from speedwatch.sources.readings import READING_COLUMNS
from speedwatch.streaming.detection import READING, first_messages

MAX_GAP = det.DEFAULT_MAX_GAP


def camera_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated readings: the reading set every detection job uses."""
    return inputs.readings(spark, tables_dir).select(*READING_COLUMNS)


def readings_with_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its camera's limit and whether its spot speed is over it."""
    r = det.readings_with_limit(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir))
    return r.select(
        "event_id", "car_plate", "camera_id", "timestamp", "speed_reading", "speed_limit", "speed_flag_instant"
    )


def segment_pairs(
    spark: SparkSession, tables_dir: str, cam_a: int = 1, cam_b: int = 2, max_gap: str = MAX_GAP
) -> DataFrame:
    """Every A-then-B pair of one plate's readings within the bound, with mean speed and flag."""
    p = det.segment_pairs(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), cam_a, cam_b, max_gap)
    return p.select(
        "event_id_a",
        "event_id_b",
        "car_plate",
        "timestamp_a",
        "timestamp_b",
        "speed_reading_a",
        "speed_reading_b",
        "avg_speed_reading",
        "speed_flag_average",
    )


def journeys(
    spark: SparkSession,
    tables_dir: str,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str = MAX_GAP,
) -> DataFrame:
    """Every A, B, C triple of one plate within the bounds, with all five flags."""
    return det.journeys(
        inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), cam_a, cam_b, cam_c, max_gap
    )


def journey_violations(
    spark: SparkSession,
    tables_dir: str,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str = MAX_GAP,
) -> DataFrame:
    """Each journey's true flags as typed violations, one row per journey and violation."""
    rows = det.journeys(
        inputs.readings(spark, tables_dir),
        inputs.cameras(spark, tables_dir),
        cam_a,
        cam_b,
        cam_c,
        max_gap,
        keep_limits=True,
    )
    return det.journey_violations(rows).select(
        "event_id_a",
        "event_id_b",
        "event_id_c",
        "car_plate",
        "type",
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
        "measured_speed",
        "speed_limit",
        "date",
    )


def detect_violations(
    spark: SparkSession,
    tables_dir: str,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str = MAX_GAP,
) -> DataFrame:
    """Every distinct spot and average violation over complete A, B, C journeys."""
    return det.detect_violations(
        inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), cam_a, cam_b, cam_c, max_gap
    )


def compliant_journeys(
    spark: SparkSession,
    tables_dir: str,
    cam_a: int = 1,
    cam_b: int = 2,
    cam_c: int = 3,
    max_gap: str = MAX_GAP,
) -> DataFrame:
    """Complete journeys with no flag set."""
    return det.compliant_journeys(journeys(spark, tables_dir, cam_a, cam_b, cam_c, max_gap))


def detect_violations_by_rule(spark: SparkSession, tables_dir: str, max_gap: str = MAX_GAP) -> DataFrame:
    """Every speeding reading and adjacent segment on its own, with no complete journey needed."""
    return det.detect_violations_by_rule(
        inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), max_gap
    )


def segment_travel_speed(spark: SparkSession, tables_dir: str, max_gap: str = MAX_GAP) -> DataFrame:
    """Distance over travel time between adjacent cameras, against the end camera's limit."""
    return det.segment_travel_speed(
        inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), max_gap
    )


def segment_travel_violations(spark: SparkSession, tables_dir: str, max_gap: str = MAX_GAP) -> DataFrame:
    """Average-speed violations by distance over travel time."""
    return det.segment_travel_violations(
        inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), max_gap
    )


def speed_rule_comparison(spark: SparkSession, tables_dir: str, max_gap: str = MAX_GAP) -> DataFrame:
    """Passages per day and segment, and how many each speed rule catches."""
    return det.speed_rule_comparison(inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), max_gap)


def camera_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each camera's next camera downstream, with the segment length and end limit."""
    return det.camera_segments(inputs.cameras(spark, tables_dir)).select(
        "camera_id_start", "camera_id_end", "distance_km", "speed_limit"
    )


def route_journeys(spark: SparkSession, tables_dir: str, max_gap: str = MAX_GAP) -> DataFrame:
    """Maximal runs of one plate's readings along consecutive cameras."""
    return routes.route_journeys(
        spark, inputs.readings(spark, tables_dir), inputs.cameras(spark, tables_dir), max_gap
    )


def camera_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera and UTC day: readings, distinct plates, speeding readings, mean and top speed."""
    cams = inputs.cameras(spark, tables_dir)
    r = det.readings_with_limit(inputs.readings(spark, tables_dir), cams)
    known = r.join(bounded_broadcast(cams.select("camera_id")), "camera_id", "left_semi")
    return known.groupBy("camera_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("car_plate").alias("plates"),
        F.count_if("speed_flag_instant").alias("speeding"),
        F.avg("speed_reading").alias("mean_speed"),
        F.max("speed_reading").alias("max_speed"),
    )


def rejudge_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What corrected speed limits change: violations withdrawn, added and kept."""
    parsed = parse_event_messages(inputs.table(spark, tables_dir, "rush_message"))
    return det.rejudge_violations(
        first_messages(parsed, READING), inputs.cameras(spark, tables_dir), inputs.table(spark, tables_dir, "limit_change")
    )
