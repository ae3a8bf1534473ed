"""Writing results: text folders, staged tables, and per-batch outputs of streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_text_lines(lines: DataFrame, folder: str, column: str = "line") -> str:
    """Write one text line per row into ``folder`` (part files, unordered, no
    header), each ended by a line feed."""
    lines.select(column).write.mode("errorifexists").option("lineSep", "\n").text(folder)
    return folder


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line`` per line written by :func:`write_text_lines`, split at line feeds only."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Used where one result feeds several outputs: the work runs once, lineage is
    cut, and a lost executor re-reads the staged files instead of recomputing.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` on their file system."""
    fs, hpattern = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(hpattern) or [])


def batch_folder(folder: str, batch_id: int | str) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` on their file system (atomic where the
    store supports it, as HDFS does); the folder above ``target`` is made if need be."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def publish_once(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target``, unless that was done before."""
    if not exists(spark, target) and not rename(spark, source, target) and not exists(spark, target):
        raise RuntimeError(f"could not publish {source} as {target}")


def write_batch_once(batch: DataFrame, folder: str, batch_id: int | str) -> None:
    """Write a micro-batch into its own sub-folder unless it was already committed.

    A restarted stream replays the same batch id with the same rows. Each
    attempt writes to a fresh folder under ``_attempts`` and is published by
    renaming it to ``batch_id=<id>``; a replay finds that folder and writes
    nothing. Readers only see published batches, and nothing is ever deleted.
    Any tool can open ``folder`` as a table partitioned by ``batch_id``.
    """
    spark = batch.sparkSession
    target = batch_folder(folder, batch_id)
    if exists(spark, target):
        return
    attempt = f"{folder.rstrip('/')}/_attempts/batch-{batch_id:0>12}-{uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").parquet(attempt)
    publish_once(spark, attempt, target)


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All published batch sub-folders of ``folder`` as one table (empty, with
    ``schema``, before the first batch is published)."""
    pattern = f"{folder.rstrip('/')}/batch_id=*"
    fs, hpattern = _fs_and_path(spark, pattern)
    published = fs.globStatus(hpattern)
    if not published:
        if schema is None:
            raise FileNotFoundError(pattern)
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(pattern)
