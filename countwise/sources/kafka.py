"""Kafka topics as message tables, where Spark's Kafka connector is installed.

The transforms in this package read messages as ``message_id, topic, payload,
publish_time, arrival_time``. This maps a Kafka topic onto those columns, so a
deployment with a broker can replace the Parquet topic folders used here.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConnectorMissing(RuntimeError):
    """Spark's Kafka connector is not on the classpath."""


def read_kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str, stream: bool = True, **options: str
) -> DataFrame:
    """Messages of a Kafka topic as ``message_id, topic, payload, publish_time, arrival_time``.

    ``message_id`` is ``partition:offset``, unique within the topic; the record
    timestamp is the publish time; ``arrival_time`` is the reader's clock (per
    micro-batch in a stream). Further reader ``options`` (offsets, rate limits)
    pass through.
    """
    reader = spark.readStream if stream else spark.read
    try:
        raw = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .options(**options)
            .load()
        )
    except AnalysisException as e:
        if "kafka" in str(e).lower():
            raise ConnectorMissing(
                "Spark's Kafka connector (spark-sql-kafka) is not installed; "
                "add it to the session's packages to read Kafka topics"
            ) from e
        raise
    return raw.select(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("topic"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("arrival_time"),
    )


def write_kafka_records(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Publish ``topic, key, value, headers`` to the Kafka topics that ``topic`` names.

    Spark's connector cannot set a record's time; Kafka stamps records as they arrive.
    """
    writer = records.select("topic", "key", "value", "headers").write.format("kafka")
    try:
        writer.option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true").options(**options).save()
    except AnalysisException as e:
        if "DATA_SOURCE_NOT_FOUND" in str(e) or "Failed to find data source" in str(e):
            raise ConnectorMissing("Spark's Kafka connector (spark-sql-kafka) is not installed") from e
        raise
