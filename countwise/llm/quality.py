"""Quality rules: reject documents whose text statistics are outliers.

Each language and source gets a robust centre and covariance of its documents'
statistics, by minimum covariance determinant: start from the shortest interval
that holds half of each statistic's values, then repeatedly refit on the half of
the documents that lies nearest. Outliers thus have no say while they are the
minority, even as copies of one page. Documents far from the centre by
Mahalanobis distance are rejected. All steps are column expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import staged

WORD_GAP = r"[\x20\x09-\x0D]+"
FEATURES = ["word_length", "symbols", "line_copies", "word_copies"]
# Smallest spread of each statistic: rates that are zero in most documents have no spread of their own.
FLOORS = {"word_length": 0.05, "symbols": 0.03, "line_copies": 0.12, "word_copies": 0.1}
# Positions of words within a text take 26 bits.
MAX_POSITION = (1 << 26) - 1
# Share of documents that a fit rests on. Half withstands the most outliers.
SUPPORT = 0.5
# The nearest half of normally distributed points in four dimensions has this much less variance than all.
HALF_VARIANCE = 0.474
REFITS = 3
CUTOFF = 60.0


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs twice or more.

    Windows are compared by 64-bit hash. To find repeats, a window's hash and
    its position share one number, so that a plain sort of numbers puts equal
    windows side by side.
    """
    w, last = F.col("_words"), F.size("_words")
    window = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    docs = docs.withColumn("_grams", F.slice(window, 1, F.greatest(last - 2, F.lit(0))))
    grams = F.col("_grams")
    placed = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(-1 - MAX_POSITION)).bitwiseOR(i.cast("long")))
    repeats = F.size(grams) > F.size(F.array_distinct(grams))
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    s = F.col("_sorted")

    def gram(x: Column) -> Column:
        return F.get(grams, x.bitwiseAND(F.lit(MAX_POSITION)).cast("int"))

    twice = F.filter(s, lambda x, k: (gram(x) == gram(F.get(s, k - 1))) | (gram(x) == gram(F.get(s, k + 1))))
    at = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.lit(MAX_POSITION)).cast("int")))
    docs = docs.withColumn("_twice", at)
    t = F.col("_twice")
    # Windows that overlap share words: each adds the words up to the next one, three at most.
    added = F.transform(t, lambda i, k: F.least(F.coalesce(F.get(t, k + 1) - i, F.lit(3)), F.lit(3)))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", F.array_remove(F.split(content, WORD_GAP), ""))
    docs = docs.withColumn("_lines", F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = (
        docs.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
    )
    return _repeated_words(docs).drop("_words", "_lines", "_grams", "_sorted", "_twice")


def features() -> dict[str, Column]:
    """The statistic vector: logarithms and square roots keep ordinary documents close to a normal shape."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log1p(F.col("word_chars") / per_word),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "line_copies": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "word_copies": F.sqrt(F.col("n_repeat_words") / per_word),
    }


def _with_distance(rows: DataFrame, fits: DataFrame, group: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the fit of the row's group.

    The fit holds the lower triangle L of the covariance's Cholesky factor;
    solving L z = x - centre gives the distance as the sum of z squared.
    """
    on = reduce(lambda a, b: a & b, (F.col(f"r.{g}").eqNullSafe(F.col(f"f.{g}")) for g in group))
    rows = rows.alias("r").join(fits.alias("f"), on, "left").select("r.*", "f.fit")
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"fit.m{i}")
        for j in range(i):
            rest = rest - F.col(f"fit.l{i}{j}") * F.col(f"_z{j}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"fit.l{i}{i}"))
        solved.append(F.col(f"_z{i}") * F.col(f"_z{i}"))
    return rows.withColumn("distance", sum(solved[1:], solved[0])).drop("fit", *(f"_z{i}" for i in range(len(FEATURES))))


def _factor(moments: DataFrame, group: list[str]) -> DataFrame:
    """Centre and Cholesky factor per group from ``n``, sums ``s<i>`` and products ``p<i><j>``."""
    size = len(FEATURES)
    out = moments
    for i in range(size):
        out = out.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    for i in range(size):
        for j in range(i + 1):
            rest = (F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) / HALF_VARIANCE
            if i == j:
                rest = F.greatest(rest, F.lit(0.0)) + FLOORS[FEATURES[i]] ** 2
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            smallest = FLOORS[FEATURES[i]] / 10
            out = out.withColumn(
                f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(smallest**2))) if i == j else rest / F.col(f"l{j}{j}")
            )
    names = [f"m{i}" for i in range(size)] + [f"l{i}{j}" for i in range(size) for j in range(i + 1)]
    return out.select(*group, F.struct(*names).alias("fit"))


def _start(rows: DataFrame, group: list[str]) -> DataFrame:
    """First fit: middle and width of each statistic's shortest half, as independent spreads."""
    size, steps = len(FEATURES), 20
    levels = [k / steps for k in range(steps + 1)]
    found = rows.groupBy(*group).agg(*(F.percentile_approx(f, levels, 1000).alias(f"q{i}") for i, f in enumerate(FEATURES)))
    for i in range(size):
        ends = [(F.col(f"q{i}")[k], F.col(f"q{i}")[k + steps // 2]) for k in range(steps // 2 + 1)]
        halves = F.array(*(F.struct((b - a).alias("width"), ((a + b) / 2).alias("middle")) for a, b in ends))
        found = found.withColumn(f"h{i}", F.array_min(halves))
    parts = [F.col(f"h{i}.middle").alias(f"m{i}") for i in range(size)]
    for i, name in enumerate(FEATURES):
        spread = F.col(f"h{i}.width") / 1.349
        parts += [F.lit(0.0).alias(f"l{i}{j}") for j in range(i)]
        parts.append(F.sqrt(spread * spread + FLOORS[name] ** 2).alias(f"l{i}{i}"))
    return found.select(*group, F.struct(*parts).alias("fit"))


def _refit(rows: DataFrame, fits: DataFrame, group: list[str]) -> DataFrame:
    """One concentration step: fit again on the nearest ``SUPPORT`` share of each group, and one document more.

    Sums are gathered per band of distance, so a group of any size reduces in
    every task first, and the nearest bands that reach the share are added up.
    The last band only counts as far as it is needed: it may hold many copies.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    band = F.floor(F.log(F.greatest(F.col("distance"), F.lit(1e-6))) * 8)
    sums = (
        _with_distance(rows, fits, group)
        .groupBy(*group, band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}{j}") for i, j in pairs),
        )
    )
    nearer = Window.partitionBy(*group).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*group)
    kept = (
        sums.withColumn("_before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
        .withColumn("_all", F.sum("n").over(everyone))
        .withColumn("_part", F.least((F.floor(SUPPORT * F.col("_all")) + 1 - F.col("_before")) / F.col("n"), F.lit(1.0)))
        .where(F.col("_part") > 0)
    )
    names = ["n", *(f"s{i}" for i in range(size)), *(f"p{i}{j}" for i, j in pairs)]
    return _factor(kept.groupBy(*group).agg(*(F.sum(F.col(c) * F.col("_part")).alias(c) for c in names)), group)


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    group: tuple[str, ...] = ("lang", "source"),
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A text fails the base rules with fewer than 50 words, or when more than
    half of its words repeat. The others are fitted per ``group`` (null is a
    group of its own) and kept up to a squared distance of ``cutoff``. Nulls
    count as empty texts, repeated rows are judged alike, and an empty table
    gives an empty result.
    """
    names = [f"group_{i}" for i in range(len(group))]
    measured = text_statistics(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(text).alias("text"),
            *(F.col(g).cast("string").alias(n) for g, n in zip(group, names, strict=True)),
        )
    ).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = staged(measured.withColumn("base_failed", failed).withColumns(features()), "quality-statistics")
    passed = rows.where(~F.col("base_failed"))
    fits = _start(passed, names)
    for _ in range(REFITS):
        fits = _refit(passed, fits, names)
    judged = _with_distance(rows, fits, names)
    verdict = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff)
    return judged.withColumn("kept", verdict)
