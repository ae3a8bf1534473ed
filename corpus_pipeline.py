"""The corpus pipeline: raw documents to packed training sequences.

Each stage works on what the one before it kept, written out as Parquet:
toxic documents go, one of each group of equal texts stays, one of each group
of near copies stays, secrets are blanked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import exact_dedup, near_dedup, packing, secrets, toxicity
from countwise.llm.queries import vocabulary_path
from countwise.llm.storage import staged
from countwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    net = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, net, "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.threshold(net)).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_dedup.join_similar(docs)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark."""
    ratios = secrets.train(secrets.labelled_samples(docs))
    blanked = secrets.redact(secrets.find_secrets(docs, ratios, "_secrets"), "_secrets")
    return blanked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all pieces of all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the last one's result is returned."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
