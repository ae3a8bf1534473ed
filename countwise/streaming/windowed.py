"""The per-minute mean stream: numbers in, one mean per closed window appended out.

Per micro-batch: read new messages, decode, drop rows behind the watermark, add
them to each window's running sum and count in the state store, and emit each window once, when the
watermark passes its end. State for emitted windows is evicted. Emitted rows go
to two folders, both written exactly once per batch id:

- ``windows``: ``window_start, window_end, mean``, for inspection;
- ``table``: the output table, held to its declared schema (a null in a
  required field fails the stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.conform import DeclaredField, conform
from countwise.operators.messages import PROTO_TOPIC, on_topic, with_number
from countwise.operators.windows import DEFAULT_WINDOW, window_means
from countwise.sources.sinks import batch_folder, read_batches, write_batch_once
from countwise.streaming.runner import drain

def watermarked_window_means(
    rows: DataFrame,
    time_col: str,
    value: str = "number",
    size: str = DEFAULT_WINDOW,
    lateness: str = "0 seconds",
) -> DataFrame:
    """Streaming ``window_start, window_end, mean`` of ``value`` per window of
    ``time_col``, emitted once the watermark (latest time seen minus
    ``lateness``) passes the window's end. Rows behind the watermark are
    dropped, since their window was already emitted."""
    # A watermark needs TIMESTAMP; a TIMESTAMP_NTZ column is read in the session time zone.
    rows = rows.select(F.col(time_col).cast("timestamp").alias(time_col), value).withWatermark(time_col, lateness)
    return window_means(rows, time_col, value, size)


def closed_window_means(
    messages: DataFrame,
    time_col: str = "arrival_time",
    size: str = DEFAULT_WINDOW,
    lateness: str = "0 seconds",
    topic: str = PROTO_TOPIC,
) -> DataFrame:
    """Streaming ``window_start, window_end, mean`` per closed window of ``topic``."""
    return watermarked_window_means(with_number(on_topic(messages, topic)), time_col, "number", size, lateness)


def append_window_means(
    means: DataFrame,
    fields: list[DeclaredField],
    folder: str,
    checkpoint: str,
    target: str = "window_means",
    once: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append emitted windows to ``folder/windows`` and the conformed rows to
    ``folder/table``; returns the drained query, or the running one when
    ``once`` is false."""
    windows, table = f"{folder}/windows", f"{folder}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Idle micro-batches emit nothing; skip them rather than leave an empty
        # file per output behind every trigger. Persisting lets the check and
        # the write share one evaluation of the stateful stage.
        batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch_once(batch, windows, batch_id)
        finally:
            batch.unpersist()
        written = batch.sparkSession.read.parquet(batch_folder(windows, batch_id))
        write_batch_once(conform(written, fields, target), table, batch_id)

    writer = means.writeStream.outputMode("append").foreachBatch(write)
    return drain(writer, checkpoint, once=once, interval=interval)


def read_window_means(spark: SparkSession, folder: str) -> DataFrame:
    """Every window emitted so far into ``folder``."""
    return read_batches(
        spark, f"{folder}/windows", "window_start timestamp, window_end timestamp, mean double"
    ).select("window_start", "window_end", F.col("mean"))
