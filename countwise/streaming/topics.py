"""Topic folders: publishing number messages and consuming text messages.

A topic folder is written by Spark's file sink, whose metadata log records
which files each committed batch added. A stream reading the folder sees only
committed files, and a restarted writer never commits a batch twice, so a
message is published exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.functions.payloads import decode_text, encode_number, encode_text
from countwise.operators.messages import (
    PROTO_IMPORT_TOPIC,
    PROTO_TOPIC,
    TEXT_TOPIC,
    classify_payloads,
    on_topic,
    with_number,
)
from countwise.streaming.runner import drain

# Columns of a published message.
MESSAGE_SCHEMA = "message_id string, payload binary, publish_time timestamp"


def append_to_folder(rows: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder exactly once; stop when drained
    (``once``) or keep running."""
    return drain(rows.writeStream.outputMode("append").format("parquet").option("path", folder), checkpoint, once=once)


def read_topic(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Messages published to a topic folder, as a table or as a stream."""
    if stream:
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def text_messages(messages: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """``message_id, publish_time, text`` for every message of a text topic."""
    return on_topic(messages, topic).select("message_id", "publish_time", decode_text("payload").alias("text"))


def numbers_as_text(messages: DataFrame, topic: str = PROTO_TOPIC) -> DataFrame:
    """Protobuf number messages re-encoded as decimal text messages; fails on a malformed payload."""
    return with_number(on_topic(messages, topic)).select(
        "message_id", encode_text("number").alias("payload"), "publish_time"
    )


def publish_text_topic(messages: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Publish the numbers of the protobuf topic as text messages into ``folder``."""
    return append_to_folder(numbers_as_text(messages), folder, checkpoint, once)


def consume_text_topic(messages: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Deliver every text message's decoded text into the table ``folder``."""
    return append_to_folder(text_messages(messages), folder, checkpoint, once)


def import_numbers(
    messages: DataFrame, folder: str, checkpoint: str, topic: str = PROTO_IMPORT_TOPIC, once: bool = True
) -> StreamingQuery:
    """Import a protobuf topic into ``folder/valid=true`` and ``folder/valid=false``.

    Well-formed messages get their canonical form; malformed ones are set aside
    unchanged and never fail the import. Each message is decoded once, and the
    sink's commit log covers both parts, so a restart repeats or loses none.
    """
    classified = classify_payloads(on_topic(messages, topic))
    canonical = F.when(F.col("valid"), encode_number("number")).otherwise(F.col("payload"))
    rows = classified.withColumn("payload", canonical).drop("number")
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("valid").option("path", folder)
    return drain(writer, checkpoint, once=once)


def read_imported(spark: SparkSession, folder: str, valid: bool = True, stream: bool = False) -> DataFrame:
    """The messages that :func:`import_numbers` published, or with ``valid=False`` those it set aside."""
    reader = (spark.readStream if stream else spark.read).schema(f"{MESSAGE_SCHEMA}, valid boolean")
    return reader.parquet(folder).where(F.col("valid") == valid).drop("valid")
