"""Bounded training samples, the same rows however the table is partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: Column, size: int, key: str = "doc_id") -> DataFrame:
    """``key`` and ``label`` of up to ``size`` rows per label, first by hash of the key.

    Only rows whose hash is low enough for their label's share are ranked, a few
    more than asked for, so no label is gathered as a whole. There are few labels,
    and the driver learns how often each occurs. The result is small enough to be
    sent to every task.
    """
    labelled = rows.select(key, label.alias("label")).where("label is not null")
    limit = F.lit(-(2**63)).cast("long")
    for r in labelled.groupBy("label").count().collect():
        share = (size + 6 * size**0.5 + 10) / r["count"]
        highest = 2**63 - 1 if share >= 1 else int(share * 2**64) - 2**63
        limit = F.when(F.col("label") == r["label"], F.lit(highest).cast("long")).otherwise(limit)
    order = Window.partitionBy("label").orderBy(F.xxhash64(key), key)
    ranked = labelled.where(F.xxhash64(key) <= limit).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= size).drop("rank")


def bucket_of(doc_id: str, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo ``buckets``: splits documents for training and evaluation."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % buckets
