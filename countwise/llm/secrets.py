"""Find secrets in texts by patterns and by how random a string looks.

Patterns catch assigned passwords and tokens, access keys and long hexadecimal
strings. Other unbroken runs of characters are judged by two Markov models of
neighbouring characters, one of random strings and one of ordinary words: a run
is a secret if the random model explains it much better. Ordinary words are
learned from runs too short to be judged, each different one once, so a secret
in the texts cannot make its own characters look ordinary.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kind, pattern, the group whose length counts, and the least length. In order of precedence.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [p[0] for p in PATTERNS]
RANDOM_KIND = "random"
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Runs of 3 to 15 characters are ordinary words.
WORD = re.compile(r"[A-Za-z0-9+/_=-]{3,}")
LONGEST_WORD = 15
#: Models tell apart 65 symbols: letters, digits, "+", "/" or "-" or "_", "=" together, and the border of a run.
SYMBOLS = 64
_SYMBOL = np.zeros(256, np.int64)
for _i, _c in enumerate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
    _SYMBOL[_c] = _i + 1
SIGN = 63
_SYMBOL[[43, 45, 47, 61, 95]] = SIGN
#: Natural logarithm of the odds that a run must reach: one random string in a million runs is expected.
LEAST_ODDS = float(np.log(1e6))

#: The most that one pair of characters can add to these odds.
MOST_PER_PAIR = 3.0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every pattern match that is long enough, by start and then by kind."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def other_runs(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long unbroken runs that overlap none of ``spans``, which are sorted by start."""
    starts = [start for start, _, _ in spans]
    furthest = [0, *accumulate((end for _, end, _ in spans), max)]
    runs = [m.span() for m in RUN.finditer(text)]
    return [(a, b) for a, b in runs if furthest[bisect_left(starts, b)] <= a]


def transitions(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the character pairs of all strings, border included, and each string's first pair."""
    joined = np.frombuffer(("\n" + "\n".join(strings) + "\n").encode("ascii"), np.uint8)
    symbol = _SYMBOL[joined]
    ends = np.cumsum([len(s) + 1 for s in strings])
    return symbol[:-1] * SYMBOLS + symbol[1:], np.concatenate([[0], ends[:-1]])


def log_ratio(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair from the pairs' counts in both classes.

    Each character starts with the same small weight after every other one. A
    random string is as likely to have uniformly drawn characters as those of the
    samples, which are often hexadecimal only.
    """
    table = []
    for counts, weight in ((random, 5.0), (ordinary, 0.05)):
        smoothed = counts.reshape(SYMBOLS, SYMBOLS) + weight
        table.append(smoothed / smoothed.sum(1, keepdims=True))
    # A pair that no sample has says little by itself.
    ratios = np.minimum(np.log((table[0] + 1 / SYMBOLS) / 2) - np.log(table[1]), MOST_PER_PAIR)
    # Signs join words to paths and names or draw lines, which short words do not show.
    ratios[SIGN, :] = ratios[:, SIGN] = 0
    return ratios.ravel()


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            labelled: tuple[list[str], list[str]] = ([], [])
            for value, secret in zip(part.column("value").to_pylist(), part.column("secret").to_pylist(), strict=True):
                # Characters outside the models' symbols count as a border.
                labelled[bool(secret)].append(re.sub(r"[^A-Za-z0-9+/_=-]", "\n", value or ""))
            for k, strings in enumerate(labelled):
                if strings:
                    counts[k] += np.bincount(transitions(strings)[0], minlength=SYMBOLS * SYMBOLS)
    which, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(which == 1), pa.array(pair), pa.array(counts[which, pair])], ["secret", "pair", "n"])


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios from labelled ``samples``: a ``value`` and whether it is a ``secret``.

    The driver receives two sums for each of 4,096 character pairs, whatever the number of samples.
    """
    counted = samples.select("value", "secret").mapInArrow(_count_batches, "secret boolean, pair bigint, n bigint")
    totals = np.zeros((2, SYMBOLS * SYMBOLS))
    for row in counted.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():
        totals[int(row["secret"]), row["pair"]] = row["n"]
    return log_ratio(totals[1], totals[0])


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        secret: set[str] = set()
        ordinary: set[str] = set()
        for text in batch.column("text").to_pylist():
            at = 0
            for start, end, kind in pattern_spans(text or ""):
                secret.add(text[start:end] if kind != "assign" else PATTERNS[0][1].match(text, start)[2])
                ordinary.update(WORD.findall(text, at, max(at, start)))
                at = max(at, end)
            ordinary.update(WORD.findall(text or "", at))
        words = [w for w in ordinary if len(w) <= LONGEST_WORD]
        labels = [True] * len(secret) + [False] * len(words)
        yield pa.RecordBatch.from_arrays([pa.array([*secret, *words], pa.string()), pa.array(labels, pa.bool_())], ["value", "secret"])


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Different samples that the patterns label: what they match is a secret, other short words are ordinary.

    Runs long enough to be judged are no samples, since any of them may be a secret.
    """
    return docs.select("text").mapInArrow(_sample_batches, "value string, secret boolean").distinct()


def _find_batches(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, least: float, name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [t or "" for t in part.column("text").to_pylist()]
            found = [pattern_spans(t) for t in texts]
            runs = [(i, a, b) for i, t in enumerate(texts) for a, b in other_runs(t, found[i])]
            if runs:
                pairs, first = transitions([texts[i][a:b] for i, a, b in runs])
                odds = np.add.reduceat(ratios[pairs], first)
                for (i, a, b), secret in zip(runs, (odds >= least).tolist(), strict=True):
                    if secret:
                        found[i].append((a, b, RANDOM_KIND))
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in sorted(f, key=_order)] for f in found]
            spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))
            yield pa.RecordBatch.from_arrays([*part.columns, spans], [*part.schema.names, name])


def _order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], [*KINDS, RANDOM_KIND].index(span[2])


def find_secrets(docs: DataFrame, ratios: np.ndarray, name: str = "secrets", least: float = LEAST_ODDS) -> DataFrame:
    """Add ``name``, the ``start, end, kind`` of each secret in ``text``, in code points, end exclusive.

    Null and empty texts have none. Other columns pass through unchanged, but a
    column already called ``name`` is replaced.
    """
    docs = docs.drop(name)
    spans = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()).add("kind", T.StringType()))
    schema = T.StructType([*docs.schema.fields, T.StructField(name, spans)])
    return docs.mapInArrow(partial(_find_batches, ratios=ratios, least=least, name=name), schema)


def spans_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    parts = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def _blanked(text: str, spans: list[dict], mark: str) -> str:
    pieces, at = [], 0
    for span in spans:
        if span["start"] >= at:
            pieces += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*pieces, text[at:]])


def _blank_batches(batches: Iterator[pa.RecordBatch], name: str, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = zip(part.column("text").to_pylist(), part.column(name).to_pylist(), strict=True)
            texts = pa.array([_blanked(t, s, mark) if s else t for t, s in rows], pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", texts)


def redact(docs: DataFrame, name: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """Replace every secret of ``text`` by ``mark``, given the spans in column ``name``; overlapping secrets share one mark."""
    return docs.mapInArrow(partial(_blank_batches, name=name, mark=mark), docs.schema)
