"""Toxicity scores from a small convolutional text classifier.

Words, and their beginnings, are hashed into an embedding table. Filters over
one, two and three neighbouring words slide along the whole text, the strongest
response of each is kept, and a logistic layer turns these into a score. The
network is trained on all labelled documents, where they lie: partitions learn
side by side, and their mean is the start of the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.llm.storage import sent_if_few, staged
from countwise.llm.text_arrays import NOT_LETTERS, chunks, words

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Bytes from a word's start that are hashed too, so that inflected forms share features.
STEMS = (4, 5, 6, 7, 8)
EPOCHS = 6
#: Steps draw their documents from so many bytes of text at a time.
SHUFFLED_BYTES = 1 << 20
#: Weights are added up in so many pieces.
SLICES = 32
DEFAULT_THRESHOLD = 0.3


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of every word (the word and its beginnings), and each text's first word."""
    w = words(texts, NOT_LETTERS)
    columns = [w.code % np.uint64(BUCKETS - 1) + np.uint64(1)]
    for n in STEMS:
        stem = w.hash_of(w.start, np.minimum(w.start + n, w.end)) % np.uint64(BUCKETS - 1) + np.uint64(1)
        columns.append(np.where(w.end - w.start > n, stem, 0))
    return np.stack(columns, 1).astype(np.int32), w.bounds


@dataclass
class Network:
    """Weights of the classifier; bucket 0 stands for "no feature" and stays zero."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter per text, its position, and the word vectors.

        Two zero words follow each text, so that every width fits and no filter reaches into the next text.
        """
        n = np.diff(bounds)
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(features)) + 2 * row
        vectors = np.zeros((len(features) + 2 * len(n) + 2, SIZE), np.float32)
        vectors[place] = self.embedding[features].sum(1)
        first = bounds[:-1] + 2 * np.arange(len(n))
        best, where = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            response = sum(vectors[k : len(vectors) - 2 + k] @ weights[k] for k in range(width))
            top = np.maximum.reduceat(response, first, axis=0)
            segment = np.repeat(np.arange(len(n)), n + 2)
            for f in range(response.shape[1]):
                at = np.flatnonzero(response[:, f] == top[segment, f])
                where.append(at[np.searchsorted(at, first)])
            best.append(top)
        return np.concatenate(best, 1) + self.bias, np.stack(where, 1), vectors

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each text."""
        n = np.diff(bounds)
        first = bounds[:-1] + 2 * np.arange(len(n))
        place = np.arange(len(features)) + 2 * np.repeat(np.arange(len(n)), n)
        vectors = np.zeros((len(features) + 2 * len(n) + 2, SIZE), np.float32)
        for column in features.T:
            vectors[place] += self.embedding[column]
        best = [
            np.maximum.reduceat(sum(vectors[k : len(vectors) - 2 + k] @ w[k] for k in range(width)), first, axis=0)
            for width, w in zip(WIDTHS, self.filters, strict=True)
        ]
        hidden = np.maximum(np.concatenate(best, 1) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset, -30, 30)))


#: Shapes of all weights in one vector: embedding, filters, bias, output and offset.
SHAPES = [(BUCKETS, SIZE), *[(width, SIZE, FILTERS) for width in WIDTHS], (FILTERS * len(WIDTHS),), (FILTERS * len(WIDTHS),), (1,)]
_ENDS = np.cumsum([int(np.prod(shape)) for shape in SHAPES])


def _parts(vector: np.ndarray) -> list[np.ndarray]:
    """Views of the weights in ``vector``, in the order of ``SHAPES``."""
    return [part.reshape(shape) for part, shape in zip(np.split(vector, _ENDS[:-1]), SHAPES, strict=True)]


def _network(vector: np.ndarray) -> Network:
    embedding, *filters, bias, output, offset = _parts(vector)
    return Network(embedding, filters, bias, output, float(offset[0]))


def _start(seen: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """First weights: one embedding dimension holds how much likelier toxic texts are to have the feature.

    ``seen`` counts the ``documents`` of each label that have a feature.
    """
    odds = np.log((seen[1] + 0.5) / (max(documents[1], 1) + 1)) - np.log((seen[0] + 0.5) / (max(documents[0], 1) + 1))
    certain = seen.sum(0) / (seen.sum(0) + 4)
    rng = np.random.default_rng(7)
    vector = np.zeros(_ENDS[-1], np.float32)
    embedding, *filters, bias, output, offset = _parts(vector)
    embedding[:] = rng.normal(0, 0.05, embedding.shape)
    embedding[:, 0] = np.clip(odds * certain, -3, 3) / 2
    embedding[0] = 0
    for weights in filters:
        weights[:] = rng.normal(0, 0.2, weights.shape)
        weights[:, 0, : FILTERS // 2] = 1 / len(weights)
    bias[:], output[:], offset[:] = -0.5, 0.3, -1.0
    return vector


def _step(vector: np.ndarray, history: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
    """One step of Adagrad on the features of a few texts; changes ``vector`` and ``history``."""
    net = _network(vector)
    x = np.concatenate(texts)
    b = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    best, where, vectors = net.pooled(x, b)
    hidden = np.maximum(best, 0)
    error = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset, -30, 30))) - labels
    error *= weights / len(texts)
    inward = error[:, None] * net.output * (best > 0)
    steps = [*[np.zeros_like(w) for w in net.filters], inward.sum(0), hidden.T @ error, error.sum(keepdims=True)]
    back = np.zeros_like(vectors)
    for g, width in enumerate(WIDTHS):
        for f in range(FILTERS):
            at, d = where[:, g * FILTERS + f], inward[:, g * FILTERS + f]
            for k in range(width):
                steps[g][k, :, f] = d @ vectors[at + k]
                np.add.at(back, at + k, d[:, None] * net.filters[g][k, :, f])
    # Only words under some filter's strongest response change their embedding.
    touched = np.flatnonzero(back.any(1))
    place = np.full(len(vectors), -1)
    place[np.arange(len(x)) + 2 * np.repeat(np.arange(len(texts)), np.diff(b))] = np.arange(len(x))
    touched = touched[place[touched] >= 0]
    (embedding, *params), (squares, *others) = _parts(vector), _parts(history)
    for column in x[place[touched]].T:
        real = column > 0
        np.add.at(squares, column[real], back[touched][real] ** 2)
        np.add.at(embedding, column[real], -rate * back[touched][real] / np.sqrt(squares[column[real]]))
    for p, h, step in zip(params, others, steps, strict=True):
        h += step**2
        p -= rate * step / np.sqrt(h)


def _slices(vector: np.ndarray, documents: int) -> pa.RecordBatch:
    """``slice, documents, total``: a task's vector in pieces, to be added up in several tasks."""
    pieces = [piece.astype(np.float32).tobytes() for piece in np.array_split(vector, SLICES)]
    columns = [pa.array(range(SLICES), pa.int32()), pa.array([documents] * SLICES, pa.int64()), pa.array(pieces, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["slice", "documents", "total"])


def _add_slices(table: pa.Table) -> pa.Table:
    """Sum of each slice, and the mean over the documents of those tasks that changed a value."""
    total = weighted = documents = 0
    for n, piece in zip(table.column("documents").to_pylist(), table.column("total").to_pylist(), strict=True):
        values = np.frombuffer(piece, np.float32).astype(np.float64)
        total, weighted, documents = total + values, weighted + n * values, documents + n * (values != 0)
    mean = weighted / np.maximum(documents, 1)
    return pa.table({"slice": table.column("slice")[:1], "total": pa.array([total.tobytes()]), "mean": pa.array([mean.tobytes()])})


def _added(rows: DataFrame, task: Callable, how: str) -> np.ndarray:
    """The ``total`` or ``mean`` of the vectors that ``task`` makes of each partition; empty without any."""
    made = rows.mapInArrow(task, "slice int, documents bigint, total binary")
    added = made.groupBy("slice").applyInArrow(_add_slices, "slice int, total binary, mean binary")
    pieces = added.select("slice", how).orderBy("slice").collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r[how], np.float64) for r in pieces)])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label with each feature, then documents of each label."""
    seen, documents = np.zeros((2, BUCKETS)), np.zeros(2)
    for part in chunks(batches):
        features, bounds = word_features(part.column("text"))
        labels = part.column("label").to_numpy()
        documents += np.bincount(labels, minlength=2)
        row = np.repeat(np.arange(len(labels)), np.diff(bounds))
        pairs = np.unique(row[:, None] * BUCKETS + features)
        np.add.at(seen, (labels[pairs // BUCKETS], pairs % BUCKETS), 1)
    if documents.any():
        yield _slices(np.concatenate([seen.ravel(), documents]), int(documents.sum()))


def _learn(batches: Iterator[pa.RecordBatch], shared, balance: np.ndarray, rate: float, seed: int) -> Iterator[pa.RecordBatch]:
    """How one pass over a partition changes the weights and their history."""
    before = shared.value
    now = before.copy()
    vector, history = np.split(now, 2)
    rng, documents = np.random.default_rng(seed), 0
    for part in chunks(batches, size=SHUFFLED_BYTES):
        texts: list[np.ndarray] = []
        for piece in chunks([part]):
            features, bounds = word_features(piece.column("text"))
            texts += np.split(features, bounds[1:-1])
        labels = part.column("label").to_numpy()
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 32)):
            _step(vector, history, [texts[i] for i in chosen], labels[chosen], balance[labels[chosen]], rate)
        documents += len(labels)
    if documents:
        yield _slices(now - before, documents)


def calibrate(scored: DataFrame) -> dict[str, float]:
    """For each language with enough toxic examples the threshold with the best F1, from ``lang, label, score``.

    Scores are rounded to four digits, so each language has few different ones.
    """
    counts = scored.where("lang is not null").groupBy("lang", F.round("score", 4).alias("score"))
    counts = counts.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    each, falling = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy(F.desc("score"))
    f1 = 2 * F.sum("toxic").over(falling) / (F.sum("n").over(falling) + F.sum("toxic").over(each))
    judged = counts.select(
        "lang",
        "score",
        f1.alias("f1"),
        F.sum("toxic").over(each).alias("toxic"),
        F.sum("n").over(each).alias("n"),
        ((F.col("score") + F.lead("score", 1, 0.0).over(falling)) / 2).alias("threshold"),
    )
    best = judged.where("toxic >= 20 and n - toxic >= 20").groupBy("lang").agg(F.max_by("threshold", F.struct("f1", "score")).alias("threshold"))
    return {r["lang"]: r["threshold"] for r in best.collect()}


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rate: float = 0.05) -> Network:
    """Fit on all documents of ``docs`` that ``labels`` marks by ``toxic``; ``usable`` limits which ids may be learned from.

    Each pass starts every partition from the same weights and takes the mean of
    what they have learned. Without labelled documents every text scores near zero.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    known = known if usable is None else known.where(usable)
    known = known.groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("label"))
    rows = docs.select("doc_id", "text", "lang").join(sent_if_few(known), "doc_id")
    # Partitions that are alike learn alike; a fixed order makes the weights repeatable.
    rows = rows.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", "lang", "label")
    rows = staged(rows, "labelled-texts")
    seen = _added(rows.select("text", "label"), _count_features, "total")
    if not len(seen):
        net = _network(np.zeros(_ENDS[-1], np.float32))
        net.offset = -5.0
        return net
    vector = _start(seen[:-2].reshape(2, BUCKETS), seen[-2:])
    state = np.concatenate([vector, np.full_like(vector, 1e-2)])
    # Both labels weigh the same in learning.
    balance = (seen[-2:].sum() / 2 / np.maximum(seen[-2:], 1)).astype(np.float32)
    learn = partial(_learn, balance=balance, rate=rate)
    for epoch in range(EPOCHS):
        shared = docs.sparkSession.sparkContext.broadcast(state)
        change = _added(rows.select("text", "label"), partial(learn, shared=shared, seed=epoch), "mean")
        state = state + change.astype(np.float32)
        shared.unpersist()
    net = _network(state[: len(vector)])
    # Scores lean towards the more frequent label of the table.
    if seen[-2:].all():
        net.offset += float(np.log(seen[-1] / seen[-2])) / 2
    net.thresholds = calibrate(score_toxicity(rows, net))
    return net


def _score_batches(batches: Iterator[pa.RecordBatch], shared, score: str) -> Iterator[pa.RecordBatch]:
    net = shared.value
    for part in chunks(batches):
        scores = pa.array(net.score(*word_features(part.column("text"))), pa.float64())
        yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score])


def score_toxicity(docs: DataFrame, net: Network, score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; a column of that name is replaced.

    Null and empty texts get the score of a text without any feature. The
    network has a fixed size of about 2 MB, and is sent to every worker once.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return docs.mapInArrow(partial(_score_batches, shared=shared, score=score), schema)


def threshold(net: Network, lang: str = "lang") -> Column:
    """The score from which a text in ``lang`` counts as toxic."""
    limit = F.lit(DEFAULT_THRESHOLD)
    for name, value in net.thresholds.items():
        limit = F.when(F.col(lang) == name, value).otherwise(limit)
    return limit
