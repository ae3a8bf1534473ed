"""Corpus jobs over the ``documents`` table, each with its production parameters.

Every job takes ``(spark, data_dir)``, reads whole texts of the whole table and
returns one row per document, or per piece of a document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import bpe, exact_dedup, fingerprints, hard_negatives, language, language_model, lexical_search, near_dedup, packing, quality, secrets, sharding, toxicity
from countwise.llm.samples import bucket_of
from countwise.llm.successors import with_successors
from countwise.sources.tables import read_table


VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = vocabulary_path(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, and the size of its group of equal texts."""
    found = exact_dedup.find_copies(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("locator") == F.col("keep_locator")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest id."""
    return near_dedup.join_similar(read_table(spark, data_dir, "documents"))


def word_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a back-off model of the corpus."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), bucket_of("doc_id", 10) == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM_KIND)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.spans_text(by_pattern), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = bucket_of("doc_id", 4) == 2
    net = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), net).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = bucket_of("doc_id", 5) == 0
    found = language.identify_language(docs, language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def outlier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def histogram_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 24 with near-equal bytes, and the slot there of every document."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; a seventh of the labels is shifted by one as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    items = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(items, F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by its words."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how much of it survives once the document's second half is replaced.

    The new half is the beginning of the next document by descending id. The
    likeness of both whole documents tells what to expect of unrelated texts.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, order = with_successors(docs, "doc_id", then="text")
    half = F.floor(F.length("text") / 2).cast("int")
    new = F.substring(F.lead("text").over(order), F.lit(1), half)
    edited = placed.withColumn("new", F.coalesce(new, F.lit(""))).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), "new")
    )
    marked = fingerprints.add_anchors(fingerprints.add_anchors(edited, "edited", "edited_anchors"), "text", "anchors")
    marked = marked.withColumn("next_anchors", F.lead("anchors").over(order)).where("not guest")
    return marked.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.fingerprint("anchors").alias("fingerprint"),
        fingerprints.fingerprint("edited_anchors").alias("edited_fingerprint"),
        fingerprints.likeness("anchors", "edited_anchors").alias("near_edited"),
        fingerprints.likeness("anchors", "next_anchors").alias("near_next"),
    )
