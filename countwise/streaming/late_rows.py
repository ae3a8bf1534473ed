"""Window means that account for every row: averaged in time, or listed as late.

A stream's watermark depends on how rows were batched, so stored messages are
replayed in the batches in which they were delivered. Each delivery carries the
greatest publish time of all deliveries before it. That time decides which rows
are late, so the result stays the same if a restarted stream takes several
deliveries at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.messages import with_number
from countwise.operators.windows import DEFAULT_WINDOW
from countwise.sources.sinks import batch_folder, publish_once, write_batch_once
from countwise.streaming.runner import session_settings, start
from countwise.streaming.windowed import watermarked_window_means

DELIVERED = "message_id string, number int, publish_time timestamp, arrival_time timestamp, seen_until timestamp"
ROW = "late boolean, window_start timestamp, window_end timestamp, mean double, message_id string, arrival_time timestamp"
#: The state holds one sum for each open window, which needs few partitions.
SETTINGS = {"spark.sql.shuffle.partitions": "2", "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def deliver(messages: DataFrame, deliveries: DataFrame, folder: str) -> Iterator[int]:
    """Publish ``messages`` into ``folder`` one delivery after another, yielding each one's number.

    A row belongs to the last delivery in ``deliveries`` (``opened_at``) that opened
    before it or as it arrived; rows before all of them come first. A delivery that
    an earlier run published is not written again. Payloads are decoded on the way;
    a malformed one fails the delivery.
    """
    opened = [r[0] for r in deliveries.select(F.unix_micros("opened_at").alias("t")).distinct().orderBy("t").collect()]
    arrived = F.unix_micros("arrival_time")
    number = sum(((arrived >= t).cast("int") for t in opened), F.lit(0))
    rows = with_number(messages).select("message_id", "number", "publish_time", "arrival_time", number.alias("delivery"))
    latest = {r[0]: r[1] for r in rows.groupBy("delivery").agg(F.unix_micros(F.max("publish_time"))).collect()}
    numbers = sorted(latest)
    before = [None, *accumulate((latest[n] for n in numbers), max)][: len(numbers)]
    seen = F.lit(None).cast("timestamp")
    for n, until in zip(numbers[1:], before[1:], strict=True):
        seen = F.when(F.col("delivery") == n, F.timestamp_micros(F.lit(until))).otherwise(seen)
    prepared = f"{folder}/_prepared/{uuid.uuid4().hex}"
    rows.withColumn("seen_until", seen).write.partitionBy("delivery").parquet(prepared)
    for n in numbers:
        publish_once(messages.sparkSession, f"{prepared}/delivery={n}", batch_folder(folder, n))
        yield n
    # Without a further row, an empty delivery lets the last one's publish times close their windows.
    if numbers:
        write_batch_once(rows.withColumn("seen_until", seen).drop("delivery").limit(0), folder, f"{numbers[-1]}-closed")
        yield numbers[-1]


def means_and_late_rows(delivered: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Stream of ``ROW``: the mean of each closed window of publish time, and every row that came too late for its window."""
    window = F.window("publish_time", size)
    late = F.coalesce(window["end"] <= F.col("seen_until"), F.lit(False))
    rows = delivered.select("*", late.alias("late"))
    means = watermarked_window_means(rows.where("not late"), "publish_time", size=size)
    means = means.select(
        F.lit(False).alias("late"), "window_start", "window_end", "mean", F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("timestamp").alias("arrival_time"),
    )
    listed = rows.where("late").select("late", window.alias("w"), "message_id", "arrival_time")
    mean = F.lit(None).cast("double").alias("mean")
    return means.union(listed.select("late", "w.start", "w.end", mean, "message_id", "arrival_time"))


def replay_deliveries(messages: DataFrame, deliveries: DataFrame, folder: str) -> None:
    """Stream ``messages`` in their deliveries: means go to ``table/late=false`` in ``folder``, late rows to ``table/late=true``.

    A stopped replay resumes with the delivery after the last one that it published,
    and repeats no row of either part, which one commit log covers. Empty deliveries change nothing.
    """
    spark = messages.sparkSession
    published, checkpoint = f"{folder}/deliveries", f"{folder}/checkpoint"

    query = None
    with session_settings(spark, SETTINGS):
        try:
            for _ in deliver(messages, deliveries, published):
                if query is None:
                    rows = means_and_late_rows(spark.readStream.schema(DELIVERED).parquet(f"{published}/batch_id=*"))
                    writer = rows.writeStream.format("parquet").partitionBy("late").option("path", f"{folder}/table")
                    query = start(writer, checkpoint, once=False, interval="0 seconds")
                query.processAllAvailable()
        finally:
            if query is not None:
                query.stop()


def read_means_and_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each closed window and each late row that was written to ``folder``."""
    return spark.read.schema(ROW).parquet(f"{folder}/table").select([c.split()[0] for c in ROW.split(", ")])
