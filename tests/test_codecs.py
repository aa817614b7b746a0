"""Round trips of the message and document codecs."""

from pyspark.sql import functions as F

from speedwatch.operators import documents as docs
from speedwatch.plans import store, traffic
from speedwatch.sources import feed as feed_codec
from speedwatch.sources import messages
from tests.helpers import spark_rows


def test_event_messages_round_trip(spark, odd):
    events = spark.read.parquet(f"{odd}/camera_event.parquet")
    encoded = traffic.encode_event_messages(spark, odd)
    assert encoded.count() == events.count()
    as_stream = encoded.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("sent_at").alias("timestamp"), "key", "value",
    )
    decoded = messages.decode_event_messages(as_stream)
    fields = ["event_id", "batch_id", "car_plate", "camera_id", "timestamp", "speed_reading"]
    nan_free = events.select(
        *fields[:-1], F.when(~F.isnan("speed_reading"), F.col("speed_reading")).alias("speed_reading")
    )
    assert sorted(spark_rows(decoded.select(*fields)), key=repr) == sorted(spark_rows(nan_free), key=repr)
    topics = {r[0] for r in encoded.select("topic").distinct().collect()}
    assert "cam-01" in topics and "cam-99" in topics


def test_unreadable_messages_are_quarantined_with_a_reason(spark, odd):
    msgs = spark.read.parquet(f"{odd}/event_message.parquet")
    good = messages.decode_event_messages(msgs).count()
    bad = messages.quarantined_event_messages(msgs)
    assert good + bad.count() == msgs.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert bad.count() > 0


def test_documents_round_trip_at_millisecond_precision(spark, sf001):
    snap = store.document_snapshot(spark, sf001)
    encoded = feed_codec.encode_documents(snap)
    as_feed = encoded.select(F.monotonically_increasing_id().alias("offset"),
                             F.current_timestamp().alias("published_at"), F.col("json").alias("doc"))
    again = docs.document_snapshot(as_feed).select("car_plate", "date", "violations", "violation_count")
    truncated = snap.select(
        "car_plate", "date",
        docs.sorted_violations(F.transform("violations", lambda e: e.withField(
            "timestamp_start", F.date_trunc("millisecond", e.getField("timestamp_start"))).withField(
            "timestamp_end", F.date_trunc("millisecond", e.getField("timestamp_end"))))).alias("violations"),
        "violation_count",
    )
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(truncated), key=repr)


def test_flattening_documents_gives_back_the_violations(spark, sf001):
    live = store.union_violations(spark, sf001).where(F.col("source") == "live").drop("source")
    grouped = docs.daily_documents(live)
    flat = docs.explode_documents(grouped)
    cols = ["car_plate", "date", "violation_id", "type", "camera_id_start", "camera_id_end", "timestamp_start",
            "timestamp_end", "measured_speed", "speed_limit"]
    assert sorted(spark_rows(flat.select(*cols)), key=repr) == sorted(spark_rows(live.select(*cols)), key=repr)
    assert grouped.agg(F.sum("violation_count")).first()[0] == live.count()
