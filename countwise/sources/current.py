"""A Parquet table that holds one current row per key.

Readers open one folder. An update rewrites only the parts of the table that hold
changed keys: each is merged into a hidden folder first and then takes the place of
the old part by a rename. What was replaced stays in the hidden folder ``_work``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.sources.sinks import exists, find, rename, stage


def recover_current(spark: SparkSession, folder: str) -> None:
    """Finish the change of a part that a crash interrupted between its two renames."""
    for old in find(spark, f"{folder}/_work/*/replaced/part=*"):
        work, part = old.rsplit("/replaced/", 1)
        if not exists(spark, f"{folder}/{part}") and exists(spark, f"{work}/merged/{part}"):
            rename(spark, f"{work}/merged/{part}", f"{folder}/{part}")


def update_current(changes: DataFrame, folder: str, keys: list[str], part: Column) -> None:
    """Put ``changes``, one row per key, into the table; rows with the same keys are replaced.

    ``part`` gives a small whole number that depends on the keys alone. Keys must not
    be null. Applying the same changes again has no effect.
    """
    spark = changes.sparkSession
    work = f"{folder}/_work/{uuid.uuid4().hex}"
    changes = stage(changes.withColumn("part", part.cast("int")), f"{work}/changes")
    parts = sorted(r[0] for r in changes.select("part").distinct().collect())
    merged = changes
    if find(spark, f"{folder}/part=*"):
        old = spark.read.schema(changes.schema).parquet(folder).where(F.col("part").isin(parts))
        merged = old.join(changes.select("part", *keys), ["part", *keys], "left_anti").select(changes.columns).union(changes)
    merged.repartition("part").write.partitionBy("part").parquet(f"{work}/merged")
    for p in parts:
        if exists(spark, f"{folder}/part={p}"):
            rename(spark, f"{folder}/part={p}", f"{work}/replaced/part={p}")
        if not rename(spark, f"{work}/merged/part={p}", f"{folder}/part={p}"):
            raise RuntimeError(f"could not publish part {p} of {folder}")


def read_current(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """The current rows (none, with ``schema``, before the first update)."""
    if not find(spark, f"{folder}/part=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("part")
