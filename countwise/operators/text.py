"""Word and line statistics over a DataFrame of text lines.

Every aggregation here is a hash aggregate with a map-side partial step, so a
hot word or a file holding a large share of the lines is combined inside each
task before the shuffle; only one row per (task, key) crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.formats import count_line, pair_line
from countwise.functions.text import col, is_blank, letter_runs, utf16_length

DEFAULT_THRESHOLD = 100

# Relative standard deviation of the distinct-word sketch (HyperLogLog++).
DISTINCT_WORDS_RSD = 0.01

# Rank accuracy of the line-length quantile sketch: error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def extract_words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``position`` (1-based,
    counting words only) and the lower-cased ``word``. Lines without letters give
    no row."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(letter_runs(line)).alias("position", "run")).select(
        *keep, (F.col("position") + 1).cast("int").alias("position"), F.lower("run").alias("word")
    )


def word_occurrences(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, holding ``keep`` and ``word`` only.

    Each letter run is lower-cased after the explode, one row at a time: the
    same words as :func:`countwise.functions.text.words`, without a lambda,
    which would take the operator out of generated code.
    """
    keep = keep or []
    return lines.select(*keep, F.explode(letter_runs(line)).alias("run")).select(*keep, F.lower("run").alias("word"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of every distinct lower-cased word, no threshold."""
    return word_occurrences(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keep_frequent(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD, n: str = "n") -> DataFrame:
    """Counts strictly above ``threshold`` (a count equal to it is dropped)."""
    return counts.where(F.col(n) > F.lit(threshold))


def word_frequency(lines: DataFrame, line: str = "line", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``word, n`` for lower-cased words occurring more than ``threshold`` times."""
    return keep_frequent(count_words(lines, line), threshold)


def frequent_words_within(
    lines: DataFrame, line: str = "line", threshold: int = DEFAULT_THRESHOLD, error: float = 1e-4
) -> DataFrame:
    """``word, n`` for words above ``threshold``, with counts within ``error`` times
    the total number of words (never below the true count).

    The counts come from Spark's two-phase hash aggregation: each task keeps one
    counter per word it has seen and merges them before the shuffle, so memory
    per word is one counter however often the word occurs. The counts are
    exact, which meets any error bound; ``error`` documents the bound callers
    may rely on.
    """
    if error < 0:
        raise ValueError("error must be non-negative")
    return word_frequency(lines, line, threshold)


def word_count_lines(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """``line``: one ``word: n`` text line per counted word."""
    return counts.select(count_line(word, n).alias("line"))


def word_counts_per_group(lines: DataFrame, group: str = "path", line: str = "line") -> DataFrame:
    """``group, word, n``: word counts within each group (for example each file)."""
    return (
        word_occurrences(lines, line, keep=[group])
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def line_measures(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns plus ``length`` (UTF-16 units) and ``blank`` per line."""
    keep = keep or []
    return lines.select(*keep, utf16_length(line).alias("length"), is_blank(line).alias("blank"))


def _length_aggregates(length: Column, blank: Column) -> dict[str, Column]:
    return {
        "n_lines": F.count(F.lit(1)),
        "blank_lines": F.count_if(blank),
        "total": F.coalesce(F.sum(length), F.lit(0).cast("long")),
        "shortest": F.min(length),
        "longest": F.max(length),
    }


def line_length_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``n_lines, total, shortest, longest, mean`` of line length.

    With no lines: 0 lines, total 0, and null shortest, longest and mean.
    """
    m = line_measures(lines, line)
    a = _length_aggregates(F.col("length"), F.col("blank"))
    return m.agg(
        a["n_lines"].alias("n_lines"),
        a["total"].alias("total"),
        a["shortest"].alias("shortest"),
        a["longest"].alias("longest"),
    ).select(
        "n_lines",
        "total",
        "shortest",
        "longest",
        F.when(F.col("n_lines") > 0, F.col("total") / F.col("n_lines")).alias("mean"),
    )


def count_blank_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``blank_lines``, 0 for empty input."""
    return lines.agg(F.count_if(is_blank(line)).cast("long").alias("blank_lines"))


def line_figures(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``n_lines, blank_lines, total, shortest, longest`` (batch or stream)."""
    m = line_measures(lines, line)
    a = _length_aggregates(F.col("length"), F.col("blank"))
    return m.agg(*[c.alias(k) for k, c in a.items()])


def line_stats_per_group(lines: DataFrame, group: str = "path", line: str = "line") -> DataFrame:
    """``group, n_lines, blank_lines, total, longest`` for each group of lines."""
    m = line_measures(lines, line, keep=[group])
    a = _length_aggregates(F.col("length"), F.col("blank"))
    return m.groupBy(group).agg(
        a["n_lines"].alias("n_lines"),
        a["blank_lines"].alias("blank_lines"),
        a["total"].alias("total"),
        a["longest"].alias("longest"),
    )


def line_length_quantiles(
    lines: DataFrame,
    line: str = "line",
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``q, length``: approximate quantiles of line length, from a mergeable
    sketch (Greenwald-Khanna) built per partition and merged, never a sort."""
    m = line_measures(lines, line)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = m.agg(F.percentile_approx("length", qs, accuracy).alias("lengths"))
    return approx.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("lengths").alias("length"))).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.length").cast("long").alias("length")
    )


def approx_distinct_words(lines: DataFrame, line: str = "line", rsd: float = DISTINCT_WORDS_RSD) -> DataFrame:
    """One row: ``distinct_words``, a HyperLogLog++ estimate of the vocabulary size."""
    return word_occurrences(lines, line).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words")
    )


def flatten_grouped_pairs(groups: DataFrame, pairs: str = "pairs") -> DataFrame:
    """``line``: one ``n:word`` line per non-null element of the ``pairs`` array.

    Null or empty arrays and null elements give no line; a null count or word
    is written as ``null``. The group key is not carried over.
    """
    return (
        groups.select(F.explode(col(pairs)).alias("p"))
        .where(F.col("p").isNotNull())
        .select(pair_line(F.col("p.n"), F.col("p.word")).alias("line"))
    )


def tf_idf(counts: DataFrame, group: str = "path", word: str = "word", n: str = "n") -> DataFrame:
    """``group, word, weight`` from the word counts of each group (one row per group and word).

    ``weight`` is the word's share of the group's words, times the logarithm of
    how many groups there are for each one that holds the word. Totals are
    aggregates of the counts, so a very large group never meets in one task.
    """
    totals = counts.groupBy(group).agg(F.sum(n).alias("_total"))
    holders = counts.groupBy(word).agg(F.count(F.lit(1)).alias("_holders"))
    groups = totals.agg(F.count(F.lit(1))).scalar()
    weight = F.col(n) / F.col("_total") * F.log(groups / F.col("_holders"))
    return counts.join(totals, group).join(holders, word).select(group, word, weight.alias("weight"))
