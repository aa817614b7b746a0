"""Camera readings as stream messages: one topic per camera, the plate as key, JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedwatch.functions.speeding import nan_to_null
from speedwatch.functions.times import parse_utc_text

MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_event_messages(readings: DataFrame) -> DataFrame:
    """One message per row: ``cam-NN`` topic, UTF-8 plate key and a JSON value.

    The value holds exactly the six reading fields; nulls (and NaN speeds) are written as
    JSON null, and the timestamp as UTC text with six fraction digits.
    """
    value = F.to_json(
        F.struct(
            F.col("event_id").cast("string").alias("event_id"),
            F.col("batch_id").cast("int").alias("batch_id"),
            F.col("car_plate").cast("string").alias("car_plate"),
            F.col("camera_id").cast("int").alias("camera_id"),
            F.date_format("timestamp", MESSAGE_TIME_FORMAT).alias("timestamp"),
            nan_to_null(F.col("speed_reading").cast("double")).alias("speed_reading"),
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.select(
        F.format_string("cam-%02d", F.col("camera_id")).alias("topic"),
        F.encode(F.col("car_plate"), "UTF-8").alias("key"),
        value.alias("value"),
        F.col("sent_at"),
    )


def _field(v: Column, field: str) -> Column:
    return F.variant_get(v, f"$.{field}", "variant")


def _kind(v: Column, field: str) -> Column:
    """JSON type of a field: OBJECT..., STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID or null."""
    return F.schema_of_variant(_field(v, field))


def _is_integer(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def parse_event_messages(messages: DataFrame) -> DataFrame:
    """Messages with their decoded reading fields and a ``reason`` when unreadable.

    A message is unreadable when its value is null, not JSON or not a JSON object, or when
    event_id (a string), camera_id (an integer) or timestamp (a time text) is missing, null,
    of the wrong type or unparsable. Other fields of the wrong type become null.
    """
    v = F.try_parse_json(F.col("value"))
    top = F.schema_of_variant(v)
    k_event, k_cam, k_ts = _kind(v, "event_id"), _kind(v, "camera_id"), _kind(v, "timestamp")
    k_batch, k_plate, k_speed = _kind(v, "batch_id"), _kind(v, "car_plate"), _kind(v, "speed_reading")
    ts_text = F.when(k_ts == "STRING", F.try_variant_get(v, "$.timestamp", "string"))
    ts = parse_utc_text(ts_text)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(v.isNull(), F.lit("not JSON"))
        .when(~top.startswith("OBJECT"), F.lit("not a JSON object"))
        .when(k_event.isNull() | (k_event == "VOID"), F.lit("missing event_id"))
        .when(k_event != "STRING", F.lit("event_id of wrong type"))
        .when(k_cam.isNull() | (k_cam == "VOID"), F.lit("missing camera_id"))
        .when(~_is_integer(k_cam), F.lit("camera_id of wrong type"))
        .when(F.try_variant_get(v, "$.camera_id", "int").isNull(), F.lit("camera_id out of range"))
        .when(k_ts.isNull() | (k_ts == "VOID"), F.lit("missing timestamp"))
        .when(ts.isNull(), F.lit("unparsable timestamp"))
    )
    return messages.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("message_timestamp"),
        F.when(k_event == "STRING", F.try_variant_get(v, "$.event_id", "string")).alias("event_id"),
        F.when(_is_integer(k_batch), F.try_variant_get(v, "$.batch_id", "int")).alias("batch_id"),
        F.when(k_plate == "STRING", F.try_variant_get(v, "$.car_plate", "string")).alias("car_plate"),
        F.when(_is_integer(k_cam), F.try_variant_get(v, "$.camera_id", "int")).alias("camera_id"),
        ts.alias("timestamp"),
        nan_to_null(
            F.when(_is_number(k_speed), F.try_variant_get(v, "$.speed_reading", "double"))
        ).alias("speed_reading"),
        reason.alias("reason"),
    )


DECODED_MESSAGE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "event_id",
    "batch_id",
    "car_plate",
    "camera_id",
    "timestamp",
    "speed_reading",
]


def decode_event_messages(messages: DataFrame) -> DataFrame:
    """Readable messages as typed readings; repeated messages stay repeated."""
    return parse_event_messages(messages).where(F.col("reason").isNull()).select(*DECODED_MESSAGE_COLUMNS)


def quarantined_event_messages(messages: DataFrame) -> DataFrame:
    """Unreadable messages with their position in the stream and the reason."""
    return (
        parse_event_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
    )


def write_event_messages(messages_df: DataFrame, folder: str) -> None:
    """Write encoded messages into one sub-folder per topic (``topic=cam-01``, ...)."""
    messages_df.write.mode("append").partitionBy("topic").parquet(folder)


# Kafka: the message columns above are the Kafka source and sink columns, so these two helpers
# connect the jobs to a broker. They need the spark-sql-kafka package on the classpath, which
# this project's test environment does not have; they are not exercised by the tests.


def kafka_messages(spark, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Camera messages from Kafka as a stream with topic, partition, offset, timestamp, key, value."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", "timestamp", "key", F.col("value").cast("string").alias("value")
    )


def write_kafka(messages_df: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish a batch of messages (``key``, ``value``, optional ``topic`` column) to Kafka."""
    writer = messages_df.select(*[c for c in ("topic", "key", "value") if c in messages_df.columns]).write.format(
        "kafka"
    ).option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
