"""Transforms over tables or streams of bus messages carrying numbers.

The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions.payloads import decode_number, decode_text, require_number

PROTO_TOPIC = "numbers-pb"
PROTO_IMPORT_TOPIC = "numbers-pb-import"
TEXT_TOPIC = "numbers-txt"


def on_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (a pushed-down equality filter)."""
    return messages.where(F.col("topic") == F.lit(topic))


def with_number(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``number``, decoded from a protobuf payload; a malformed payload fails the job."""
    return messages.withColumn("number", require_number(decode_number(payload)))


def classify_payloads(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``valid`` and ``number`` (null when not valid); never fails."""
    return messages.withColumn("_decoded", decode_number(payload)).select(
        "*", F.col("_decoded.valid").alias("valid"), F.col("_decoded.number").alias("number")
    ).drop("_decoded")


def decode_proto_payloads(messages: DataFrame) -> DataFrame:
    """``message_id, number`` per message."""
    return with_number(messages).select("message_id", "number")


def decode_text_payloads(messages: DataFrame) -> DataFrame:
    """``message_id, text`` per message: UTF-8 with U+FFFD for ill-formed bytes."""
    return messages.select("message_id", decode_text("payload").alias("text"))


def stamp_arrival(rows: DataFrame, column: str = "stamped_at") -> DataFrame:
    """Adds the processing clock as ``column``: one instant per batch query, one
    per micro-batch in a stream. Source timestamps are ignored."""
    return rows.withColumn(column, F.current_timestamp())


def delivery_delays(messages: DataFrame) -> DataFrame:
    """``topic, hour, deliveries, messages, max_delay, p99_delay`` per topic and UTC hour of publishing.

    Rows equal in ``message_id`` and ``arrival_time`` are copies of one
    delivery. Delays are in microseconds; the 99th percentile is approximate.
    Distinct messages are counted on their own, so that the percentile sketches
    are kept per hour and not per message.
    """
    deliveries = messages.select("topic", "message_id", "publish_time", "arrival_time").dropDuplicates(
        ["message_id", "arrival_time"]
    )
    timed = deliveries.select(
        "topic",
        F.window("publish_time", "1 hour")["start"].alias("hour"),
        "message_id",
        (F.unix_micros("arrival_time") - F.unix_micros("publish_time")).alias("delay"),
    )
    delays = timed.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delay").alias("max_delay"),
        F.percentile_approx("delay", 0.99, 10_000).alias("p99_delay"),
    )
    distinct = timed.select("topic", "hour", "message_id").distinct().groupBy("topic", "hour")
    joined = delays.join(distinct.agg(F.count(F.lit(1)).alias("messages")), ["topic", "hour"])
    return joined.select("topic", "hour", "deliveries", "messages", "max_delay", "p99_delay")


def kafka_records(messages: DataFrame) -> DataFrame:
    """``topic, message_id, key, value, headers, timestamp``: one record per topic and message.

    Of several deliveries the first counts. Attributes become headers in stored
    order; those without a key are left out, and no headers at all are null.
    """
    content = F.struct("ordering_key", "payload", "attributes", "publish_time")
    first = messages.groupBy("topic", "message_id").agg(F.min_by(content, "arrival_time").alias("m"))
    named = F.filter("m.attributes", lambda a: a["key"].isNotNull())
    headers = F.transform(named, lambda a: F.struct(a["key"].alias("key"), a["value"].cast("binary").alias("value")))
    return first.select(
        "topic",
        "message_id",
        F.col("m.ordering_key").cast("binary").alias("key"),
        F.col("m.payload").alias("value"),
        F.when(F.size(headers) > 0, headers).alias("headers"),
        F.date_trunc("millisecond", "m.publish_time").alias("timestamp"),
    )
