"""Means of numbers per tumbling window of time, and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW = "1 minute"


def window_means(
    rows: DataFrame,
    time_col: str,
    value: str = "number",
    size: str = DEFAULT_WINDOW,
    with_count: bool = False,
    count_of: str | None = None,
) -> DataFrame:
    """``window_start, window_end, mean`` (and ``n``) per non-empty window.

    Windows are epoch-aligned and half-open ``[start, start + size)``. The
    aggregate has a partial step, so a window holding a large share of all rows
    is reduced inside each task first. Works on streams too, under a watermark.
    ``n`` counts rows, or the non-null values of ``count_of`` when given.
    """
    aggs = [F.avg(value).alias("mean")]
    if with_count:
        aggs.append(F.count(F.col(count_of) if count_of else F.lit(1)).alias("n"))
    out = rows.groupBy(F.window(time_col, size).alias("w")).agg(*aggs)
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[a for a in ["mean", "n"] if a in out.columns],
    )


def on_time(rows: DataFrame, event_col: str, arrival_col: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Rows that arrived before the window of their event time closed.

    With zero allowed lateness, a row whose ``arrival_col`` is at or past the
    end of the ``event_col`` window it belongs to is dropped.
    """
    with_window = rows.withColumn("_event_window", F.window(event_col, size))
    return with_window.where(F.col(arrival_col) < F.col("_event_window.end")).drop("_event_window")


def global_mean(rows: DataFrame, value: str = "number") -> DataFrame:
    """One row ``mean`` over all rows, or no row at all for empty input."""
    return (
        rows.agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select("mean")
    )
