"""Reading the input tables, text files and raw file bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.text import body_lines


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a Parquet table, new files picked up as they land.

    The path is given as a one-name glob (last letter in brackets) so that the
    file source accepts a single Parquet file as well as a folder of files.
    The schema is taken from the table as it is now.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``line`` per line of the text files matching ``pattern`` (a path or glob).

    Lines split at LF, CR or CRLF; blank lines are kept. A pattern matching no
    file fails the read.
    """
    return spark.read.text(pattern).withColumnRenamed("value", "line")


def lines_of_bodies(blobs: DataFrame, key: str = "blob_id", body: str = "body") -> DataFrame:
    """``key, line_no, line`` for every line of every non-null raw body.

    Bodies are decoded as UTF-8 (ill-formed bytes become U+FFFD), a leading
    byte-order mark is dropped, and lines are split at LF, CR or CRLF. A null
    body gives no rows; repeated bodies give their lines again under their key.
    """
    return (
        blobs.where(F.col(body).isNotNull())
        .select(key, F.posexplode(body_lines(body)).alias("pos", "line"))
        .select(key, (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    )
