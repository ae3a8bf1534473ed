"""Starting streams so that they drain what is available and stop, or keep running."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold some session options while a stream starts, and put back what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    once: bool = True,
    query_name: str | None = None,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start a stream with its progress kept in ``checkpoint``.

    With ``once`` the stream processes everything available (in as many
    micro-batches as the source limits allow), runs the final batch that lets
    the watermark close windows, and stops; otherwise it runs until stopped.
    Restarting with the same checkpoint resumes where the last run committed.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start()


def drain(
    writer: DataStreamWriter,
    checkpoint: str,
    query_name: str | None = None,
    once: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Run a stream over everything available and wait for it, errors
    propagating; with ``once=False`` start it to run continuously, one
    micro-batch per ``interval``, and return the running query instead."""
    q = start(writer, checkpoint, once=once, query_name=query_name, interval=interval)
    if once:
        q.awaitTermination()
    return q
