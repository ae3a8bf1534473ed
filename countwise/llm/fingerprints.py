"""Fingerprints of documents from closed syncmers.

A syncmer is a run of ``RUN_WORDS`` words whose smallest inner run, by hash, lies at
one of its ends. Whether a run is chosen depends on its own words alone, never on
what surrounds it, so a passage brings the same anchors to every text that holds it.
Two documents can be matched, and their common passages located, by these anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An inner run is a pair of words. A run has this many: a power of two, since minima are taken by halves.
INNER_RUNS = 8
RUN_WORDS = INNER_RUNS + 1


def _least_of_both(values: str, apart: int) -> Column:
    """The lesser of each value and the one ``apart`` places on."""
    return F.transform(values, lambda v, i: F.least(v, F.get(values, i + apart)))


def add_anchors(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """Add ``name``, the ``position`` (in words, from 0) and ``hash`` of every anchor of ``text``.

    Words are split at white space. A text in which no run is chosen, such as one
    with fewer than ``RUN_WORDS`` words, has its pairs of words as anchors. Null
    counts as empty. A column already called ``name`` is replaced.
    """
    # Each step is a column of its own, so that it is computed once.
    found = docs.withColumn("_words", F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"))
    found = found.withColumn("_pairs", F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1)))).drop("_words")
    least, reach = "_pairs", 1
    while reach < INNER_RUNS:
        found = found.withColumn(f"_least{2 * reach}", _least_of_both(least, reach))
        least, reach = f"_least{2 * reach}", 2 * reach

    def closed(h: Column, i: Column) -> Column:
        run = F.hash(F.slice("_pairs", i + 1, F.lit(INNER_RUNS)))
        at_end = (h == F.get("_pairs", i)) | (h == F.get("_pairs", i + INNER_RUNS - 1))
        return F.when(at_end, F.struct(i.alias("position"), run.alias("hash")))

    # The last word has no pair, so the last runs would reach beyond the text.
    runs = F.slice(least, F.lit(1), F.greatest(F.size("_pairs") - INNER_RUNS, F.lit(0)))
    found = found.withColumn("_chosen", F.array_compact(F.transform(runs, closed)))
    pairs = F.transform("_pairs", lambda h, i: F.struct(i.alias("position"), F.hash(h).alias("hash")))
    found = found.withColumn(name, F.when(F.size("_chosen") > 0, F.col("_chosen")).otherwise(pairs))
    return found.select(*(c for c in docs.columns if c != name), name)


def fingerprint(anchors: str) -> Column:
    """The anchors' hashes in text order, as hexadecimal numbers of 8 digits."""
    return F.array_join(F.transform(f"{anchors}.hash", lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(left: str, right: str) -> Column:
    """Share of their different anchors that two texts have in common, from 0 to 1."""
    common = F.size(F.array_intersect(f"{left}.hash", f"{right}.hash"))
    return 2.0 * common / (F.size(F.array_distinct(f"{left}.hash")) + F.size(F.array_distinct(f"{right}.hash")))
