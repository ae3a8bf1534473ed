"""A table of current case reports, kept up to date from a stream of report versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.sources.current import recover_current, update_current
from countwise.streaming.runner import drain

KEYS = ("location_key", "date")


def keep_current_reports(reports: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the latest version of every location's daily report, and how many versions there were.

    Any tool that opens ``folder`` finds one row per location and day. The state holds
    one report each, so order of arrival and repeated rows do not matter. A
    micro-batch rewrites only the months for which it brings new versions.
    """
    others = [c for c in reports.columns if c not in KEYS]
    current = reports.groupBy(*KEYS).agg(
        F.max_by(F.struct(*others), "last_update").alias("latest"), F.collect_set("last_update").alias("seen")
    )
    rows = current.select(
        *(F.col(c) if c in KEYS else F.col(f"latest.{c}").alias(c) for c in reports.columns),
        F.size("seen").cast("long").alias("versions"),
    )

    recover_current(reports.sparkSession, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        update_current(batch, folder, list(KEYS), F.year("date") * 100 + F.month("date"))

    return drain(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, once=once)
