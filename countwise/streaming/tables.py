"""Appending a stream to a table of the session's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_to_table(rows: DataFrame, name: str, location: str, checkpoint: str) -> StreamingQuery:
    """Append what has arrived to table ``name``, once, and stop.

    On the first append the table is declared with the columns of ``rows``, its
    files in ``location``. Other tools of the same catalogue find it by its name.
    """
    columns = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes)
    rows.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet LOCATION '{location}'")
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.toTable(name)
    query.awaitTermination()
    return query
