"""Window means by the reader's own clock.

Rows are stamped when their micro-batch is read. A window is closed by a timer of
that clock, so it ends on time although no further message arrives.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from countwise.operators.messages import PROTO_TOPIC, on_topic, stamp_arrival, with_number
from countwise.sources.sinks import read_batches


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum and count for each window of a task, so that few rows reach the state."""
    for batch in batches:
        summed = pa.Table.from_batches([batch]).group_by("opens").aggregate([("number", "sum"), ("number", "count")])
        yield from summed.select(["opens", "number_sum", "number_count"]).rename_columns(["opens", "total", "n"]).to_batches()


def _closing(seconds: int):
    def close(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ends = int(key[0]) + seconds
        total, n = state.get if state.exists else (0, 0)
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"opens": [ends - seconds], "closes": [ends], "mean": [total / n], "n": [n]})
            return
        for part in parts:
            total, n = total + int(part["total"].sum()), n + int(part["n"].sum())
        state.update((total, n))
        state.setTimeoutDuration(max(1, ends * 1000 - state.getCurrentProcessingTimeMs()))

    return close


def clock_window_means(messages: DataFrame, seconds: int = 60, topic: str = PROTO_TOPIC) -> DataFrame:
    """Streaming ``window_start, window_end, mean, n`` per window in which numbers of ``topic`` were read.

    The stream must keep running, with a trigger interval, for its timers to fire.
    A window found open after a restart closes as soon as it has passed.
    """
    stamped = stamp_arrival(with_number(on_topic(messages, topic)).select("number"), "stamped_at")
    opens = F.expr(f"unix_seconds(stamped_at) div {seconds} * {seconds}").alias("opens")
    summed = stamped.select(opens, F.col("number").cast("long").alias("number")).mapInArrow(_sum_up, "opens long, total long, n long")
    closed = summed.groupBy("opens").applyInPandasWithState(
        _closing(seconds),
        "opens long, closes long, mean double, n long",
        "total long, n long",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return closed.select(
        F.timestamp_seconds("opens").alias("window_start"), F.timestamp_seconds("closes").alias("window_end"), "mean", "n"
    )


def await_messages(
    spark: SparkSession, query: StreamingQuery, folder: str, expected: int, max_wait_seconds: float | None = None
) -> None:
    """Wait until the windows that ``query`` wrote into ``folder`` hold ``expected`` messages, then stop it."""
    deadline = None if max_wait_seconds is None else time.monotonic() + max_wait_seconds
    try:
        while expected > (read_batches(spark, f"{folder}/windows", "n long").agg(F.sum("n")).first()[0] or 0):
            if query.exception() is not None:
                raise query.exception()
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"windows were still open after {max_wait_seconds} s")
            time.sleep(1)
    finally:
        query.stop()
