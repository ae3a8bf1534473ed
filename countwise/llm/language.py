"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of the characters of its
words. All models share one sorted array of n-gram hashes, with one column of
values per language. A text goes to the language with the lowest cross-entropy
per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.samples import sample_per_class
from countwise.llm.text_arrays import NOT_LETTERS, Words, chunks, mix, row_sums, words

#: So many texts of each language are learned from at most.
TRAINING_TEXTS = 400
ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
#: Characters that count as evidence when cross-entropies become a score.
EVIDENCE = 40


def distinct_words(w: Words) -> tuple[list[bytes], np.ndarray]:
    """The different words of a chunk, and the number of each word's entry."""
    _, first, which = np.unique(w.code, return_index=True, return_inverse=True)
    raw = w.data.tobytes()
    spans = zip(w.start[first].tolist(), w.end[first].tolist(), strict=True)
    return [raw[a:b] for a, b in spans], which


def ngrams(found: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """For each order, hashes of every character's n-gram and of its history; then
    the number of each character's word, and which words hold a letter.

    A word is read with a border before and after it; histories do not reach
    past the border. ``found`` holds runs of ASCII letters and other characters.
    """
    texts = [w.decode("utf-8", "replace").lower() for w in found]
    letters = np.array([any(c.isalpha() for c in t) for t in texts], bool)
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t) + 2 for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    depth = np.arange(len(points)) - np.repeat(first, sizes)
    predicted = np.flatnonzero(depth > 0)
    history = np.full(len(predicted), 1, np.uint64)
    orders = []
    for n in range(1, ORDER + 1):
        if n > 1:
            back = predicted - (n - 1)
            reach = depth[predicted] >= n - 1
            longer = mix(history * np.uint64(31) + points[np.maximum(back, 0)] + np.uint64(n) * np.uint64(0x1000003))
            history = np.where(reach, longer, history)
        orders.append((mix(history ^ mix(points[predicted] + np.uint64(7))), history))
    return orders, np.repeat(np.arange(len(texts)), sizes)[predicted], letters


@dataclass
class Models:
    """Values of every known n-gram and history, by order, in hash order."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    histories: list[tuple[np.ndarray, np.ndarray]]
    alphabet: int
    #: Cross-entropies above these are unlike the language's training texts.
    limits: np.ndarray

    def word_scores(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Negative log-probability of each word by language, its characters, and whether it has letters."""
        orders, owner, letters = ngrams(found)
        p = np.full((len(owner), len(self.languages)), 1 / self.alphabet)
        for (gram, history), known, contexts in zip(orders, self.grams, self.histories, strict=True):
            p = _lookup(known, gram, 0.0) + _lookup(contexts, history, 1.0) * p
        sizes = np.bincount(owner, minlength=len(found))
        ends = np.cumsum(sizes)
        cost = np.stack([row_sums(-np.log(q), np.concatenate([[0], ends])) for q in p.T], 1)
        cost[~letters] = 0
        return cost, np.where(letters, sizes, 0), letters

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text by language, and its characters in words with letters."""
        w = words(texts, NOT_LETTERS)
        if not len(w.code):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        found, which = distinct_words(w)
        cost, sizes, _ = self.word_scores(found)
        n = row_sums(sizes[which], w.bounds)
        total = np.stack([row_sums(c[which], w.bounds) for c in cost.T], 1)
        return total / np.maximum(n, 1)[:, None], n


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.full((len(keys), values.shape[1]), missing)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[at] == keys)[:, None], values[at], missing)


def fit(texts: dict[str, list[str]]) -> Models:
    """Learn one model per language from example texts."""
    languages = sorted(texts)
    if not languages:
        return Models([], [], [], 1, np.zeros(0))
    counted = []
    points: set[str] = set()
    for lang in languages:
        w = words(pa.array(texts[lang], pa.large_string()), NOT_LETTERS)
        found, which = distinct_words(w) if len(w.code) else ([], np.zeros(0, np.int64))
        points |= set(b"".join(found).decode("utf-8", "replace").lower())
        counted.append((ngrams(found), np.bincount(which, minlength=len(found))))
    grams, histories = [], []
    for n in range(ORDER):
        per_language = []
        for (orders, owner, letters), times in counted:
            gram, history = orders[n]
            weight = np.where(letters, times, 0)[owner] if len(owner) else np.zeros(0)
            if n + 1 < ORDER and len(gram):
                # Lower orders count in how many longer histories an n-gram occurs.
                longer = orders[n + 1]
                used = weight > 0
                _, one = np.unique(longer[0][used], return_index=True)
                gram, history, weight = gram[used][one], history[used][one], np.ones(len(one))
            keep = weight > 0
            gram, first, which = np.unique(gram[keep], return_index=True, return_inverse=True)
            per_language.append((gram, history[keep][first], np.bincount(which, weight[keep], len(gram))))
        known = np.unique(np.concatenate([g for g, _, _ in per_language]))
        contexts = np.unique(np.concatenate([h for _, h, _ in per_language]))
        value = np.zeros((len(known), len(languages)))
        left = np.ones((len(contexts), len(languages)))
        for k, (gram, history, count) in enumerate(per_language):
            at = np.searchsorted(contexts, history)
            total = np.bincount(at, count, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            value[np.searchsorted(known, gram), k] = (count - DISCOUNT) / total[at]
            left[:, k] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        grams.append((known, value))
        histories.append((contexts, left))
    models = Models(languages, grams, histories, len(points) + 2, np.full(len(languages), np.inf))
    for k, lang in enumerate(languages):
        entropy, n = models.entropies(pa.array(texts[lang], pa.large_string()))
        own = entropy[n > 0, k]
        if len(own):
            models.limits[k] = own.mean() + 6 * own.std() + 0.2
    return models


def train(docs: DataFrame, usable: Column | None = None) -> Models:
    """Fit on up to ``TRAINING_TEXTS`` documents of each non-null ``lang``; ``usable`` limits which rows count."""
    known = docs.where("text is not null and doc_id is not null")
    known = known if usable is None else known.where(usable)
    chosen = sample_per_class(known, F.col("lang").cast("string"), TRAINING_TEXTS).dropDuplicates(["doc_id"])
    # The sampled ids go to the scan, so that no other text is exchanged.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("label", "doc_id").collect()
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r["label"], []).append(r["text"] or "")
    return fit(texts)


def _identify_batches(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    models: Models = shared.value
    names = np.array([*models.languages, UNDETERMINED], object)
    for part in chunks(batches):
        best, score, rejected = np.full(part.num_rows, len(models.languages)), np.zeros(part.num_rows), np.ones(part.num_rows, bool)
        if models.languages:
            entropy, n = models.entropies(part.column("text"))
            lowest = entropy.argmin(1)
            odds = np.exp((entropy.min(1, keepdims=True) - entropy) * np.minimum(n, EVIDENCE)[:, None])
            best = np.where(n > 0, lowest, len(models.languages))
            score = np.where(n > 0, 1 / odds.sum(1), 0.0)
            rejected = (n == 0) | (entropy[np.arange(len(n)), lowest] > models.limits[lowest])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected)],
            ["doc_id", "lang_pred", "score", "rejected"],
        )


def identify_language(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row.

    Null texts and texts without letters are ``und`` with score 0. ``rejected``
    marks texts unlike any training text of the chosen language. The models'
    size is bounded by the training sample.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_identify_batches, shared=shared), f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )
