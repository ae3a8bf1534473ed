"""Running text statistics over a stream of lines.

Aggregates run in update mode: each micro-batch emits only the rows whose value
changed. Word counts are merged into a table of current rows. Line figures, a
single row, go to a change log whose newest entry is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.text import DEFAULT_THRESHOLD, count_words, keep_frequent, line_figures
from countwise.sources.current import read_current, recover_current, update_current
from countwise.sources.sinks import read_batches, write_batch_once
from countwise.streaming.runner import drain


def _log_changes(updates: DataFrame, folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), folder, batch_id)

    return drain(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint, once=once)


def running_line_figures(
    lines: DataFrame, folder: str, checkpoint: str, line: str = "line", once: bool = True
) -> StreamingQuery:
    """Keep ``n_lines, blank_lines, total, shortest, longest`` current in ``folder``."""
    return _log_changes(line_figures(lines, line), folder, checkpoint, once)


FIGURES_SCHEMA = "n_lines bigint, blank_lines bigint, total bigint, shortest bigint, longest bigint, batch_id bigint"


def current_line_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The latest figures logged into ``folder`` (no row before the first batch)."""
    log = read_batches(spark, folder, FIGURES_SCHEMA)
    figures = ["n_lines", "blank_lines", "total", "shortest", "longest"]
    latest = log.agg(F.max_by(F.struct(*figures), "batch_id").alias("f"), F.count(F.lit(1)).alias("_n"))
    return latest.where(F.col("_n") > 0).select("f.*")


def running_word_frequency(
    lines: DataFrame,
    folder: str,
    checkpoint: str,
    line: str = "line",
    threshold: int = DEFAULT_THRESHOLD,
    once: bool = True,
) -> StreamingQuery:
    """Keep counts of words seen more than ``threshold`` times current in the table ``folder``.

    Any tool that opens the folder finds one row per word, ``word, n``. Counts only
    grow, so a word that passed the threshold stays. The state store holds one count
    per distinct word.
    """
    spark = lines.sparkSession
    recover_current(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        update_current(batch, folder, ["word"], F.pmod(F.xxhash64("word"), F.lit(WORD_PARTS)))

    counts = keep_frequent(count_words(lines, line), threshold)
    return drain(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, once=once)


WORD_COUNTS_SCHEMA = "word string, n bigint"
#: Parts of the table of word counts, each rewritten if one of its words changes.
WORD_PARTS = 8


def current_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n``: the current count of every frequent word."""
    return read_current(spark, folder, WORD_COUNTS_SCHEMA)
