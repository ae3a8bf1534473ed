"""Exact deduplication with a stream that never forgets a text.

A stream keeps one state entry per text digest, on disk and without expiry: the
smallest document id seen with it, where that document's content lies, and how
often the digest occurred. Rows are combined per digest before they reach the
state, so a text with very many copies costs each task one row. Digests that
occurred before are hits, and a hit counts only if all bytes of both texts agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.llm.storage import staged
from countwise.plans.workspace import run_folder
from countwise.sources.sinks import read_batches, stage, write_batch_once
from countwise.streaming.runner import drain

#: State lies in RocksDB files. They are not preallocated, which would cost each
#: state partition several MB of disk, however little it holds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content.cast("binary"), 256))


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows come straight from Parquet files, otherwise a copy written there."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return staged(docs, "located-documents")


def located(docs: DataFrame) -> DataFrame:
    """Add ``locator``: the file a row lies in, by hash, and the row's number there."""
    file, row = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return docs.withColumn("locator", F.struct(file.alias("file"), row.alias("row")))


def watch_digests(digests: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Drain a stream of ``digest, doc_id, locator`` into the registry in ``folder``.

    A later call with the same folders reads new rows only and continues from
    the kept state. The state lies in RocksDB files, not on the heap.
    """
    spark = digests.sparkSession
    entry = digests.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")).alias("first"),
        F.count(F.lit(1)).alias("seen"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, folder, batch_id)

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return drain(entry.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def registry(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """``digest, first, seen``: the newest entry of every digest watched into ``folder``."""
    first = f"struct<unnamed: boolean, doc_id: {id_type}, locator: struct<file: bigint, row: bigint>>"
    log = read_batches(spark, folder, f"digest binary, first {first}, seen bigint")
    return log.groupBy("digest").agg(F.min("first").alias("first"), F.max("seen").alias("seen"))


def find_copies(docs: DataFrame, text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``locator, doc_id, digest, keep_id, keep_locator, group_size`` for every row of ``docs``.

    Of equal texts the row with the smallest ``doc_id`` is kept: ids that are
    null come last, and of rows that repeat an id the first by ``locator`` is
    kept. Null texts equal empty ones, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = located(in_files(docs)).select("locator", "doc_id", text)
    content = normalised(text)
    folder = run_folder(spark, "llm-text-digests")
    rows = stage(docs.select("locator", "doc_id", digest(content).alias("digest")), f"{folder}/rows")
    stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/rows")
    watch_digests(stream, f"{folder}/entries", f"{folder}/state")
    entries = registry(spark, f"{folder}/entries", rows.schema["doc_id"].dataType.simpleString())
    grouped = stage(rows.join(entries, "digest"), f"{folder}/grouped")

    # Hits: read the texts of digests seen twice or more, and compare each with the one that is kept.
    again = grouped.where("seen > 1").select("locator", "digest", F.col("first.locator").alias("keep"))
    hits = stage(docs.select("locator", content.alias("content")).join(again, "locator"), f"{folder}/hits")
    kept = hits.where("locator = keep").select("keep", F.col("content").alias("kept_content"))
    clashing = hits.where("locator != keep").join(kept, "keep").where("content != kept_content").select("digest").distinct()
    found = grouped.select(
        "locator",
        "doc_id",
        "digest",
        F.col("first.doc_id").alias("keep_id"),
        F.col("first.locator").alias("keep_locator"),
        F.col("seen").alias("group_size"),
    )
    clashing = stage(clashing, f"{folder}/clashing")
    if clashing.isEmpty():
        return found
    # Different texts with one digest: group these by their whole content instead.
    texts = hits.join(clashing, "digest").join(grouped.select("locator", "doc_id"), "locator")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")).alias("first")
    by_text = texts.groupBy("content").agg(first, F.count(F.lit(1)).alias("seen"))
    parted = texts.join(by_text, "content").select(
        "locator", "doc_id", "digest", F.col("first.doc_id"), F.col("first.locator"), F.col("seen")
    )
    return found.join(clashing, "digest", "left_anti").select(found.columns).union(parted)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, one of each group of equal texts, all columns unchanged."""
    docs = in_files(docs)
    columns = docs.columns
    dropped = find_copies(docs).where("locator != keep_locator").select("locator.file", "locator.row")
    dropped = dropped.select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    rows = docs.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(dropped, ["_file", "_row"], "left_anti").select(columns)
