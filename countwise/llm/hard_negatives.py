"""Mine hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Vectors are held by column, one array per dimension, and each anchor reads the
dimensions in the order of its own largest components. After each step the least
and greatest contribution that the remaining dimensions can still make bound every
row's score, and rows that can no longer enter a result leave the scan. Only the
rows that remain to the end have exact scores.

Anchors grow with the table, so they are sent to the scan in rounds of bounded
size. Every task keeps the best few rows for each anchor, whatever it reads.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import staged

#: Components are multiplied by this number and rounded down, so that scores are whole numbers.
SCALE = 256
#: Bytes of anchor vectors that every task holds during one round.
ANCHOR_BYTES = 1 << 24
#: Components in a block of rows that is scanned as a whole.
BLOCK_VALUES = 1 << 21
#: Shares of the dimensions after which rows are dropped.
STEPS = (0.25, 0.5, 0.7, 0.85, 1.0)


class Anchors(NamedTuple):
    """Anchors of one dimension; ``windows`` holds the least and greatest score of a negative for each positive."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    windows: np.ndarray | None


class Block(NamedTuple):
    """Rows by column, sorted by label and then by id."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray


def _vectors(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scaled vectors of the complete rows, apart for each number of dimensions."""
    rows = rows.drop_null().combine_chunks()
    if not rows.num_rows:
        return
    ids, labels = (rows.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
    column = rows.column("embedding").combine_chunks()
    sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
    values = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    whole = odd[ends] == odd[ends - sizes]
    for size in np.unique(sizes[whole & (sizes > 0)]).tolist():
        mine = np.flatnonzero(whole & (sizes == size))
        places = (ends[mine] - size)[:, None] + np.arange(size)
        yield ids[mine], labels[mine], np.floor(SCALE * values[places])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held: dict[int, list] = defaultdict(list)

    def block(parts: list) -> Block:
        ids, labels, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids, labels))
        return Block(ids[order], labels[order], np.ascontiguousarray(vectors[order].T))

    for batch in batches:
        for ids, labels, vectors in _vectors(pa.Table.from_batches([batch])):
            parts = held[vectors.shape[1]]
            parts.append((ids, labels, vectors))
            if sum(p[2].size for p in parts) >= BLOCK_VALUES:
                yield block(held.pop(vectors.shape[1]))
    for parts in held.values():
        yield block(parts)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > 4 * n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return places[np.lexsort((ids[places], -scores[places]))[:n]]


def _nth(scores: np.ndarray, n: int) -> float:
    return np.partition(scores, -n)[-n] if len(scores) >= n else -np.inf


class _Scan:
    """A block, prepared for the vertical scan of all anchors."""

    def __init__(self, block: Block, anchors: Anchors):
        size = len(block.columns)
        self.cuts = sorted({max(1, round(s * size)) for s in STEPS})
        least, most = block.columns.min(1), block.columns.max(1)
        ends = anchors.vectors * least, anchors.vectors * most
        peak = np.abs(anchors.vectors).max(initial=0) * np.abs(block.columns).max(initial=0) * size
        self.kind = np.float32 if peak < 2**24 else np.float64  # whole numbers stay exact
        self.columns = block.columns.astype(self.kind)
        self.vectors, self.order = anchors.vectors.astype(self.kind), anchors.order
        #: What all dimensions from each cut on add at least and at most.
        self.rest = []
        for bound in (np.minimum(*ends), np.maximum(*ends)):
            ordered = np.take_along_axis(bound, anchors.order, 1)
            total = np.concatenate([np.cumsum(ordered[:, ::-1], 1)[:, ::-1], np.zeros((len(bound), 1))], 1)
            self.rest.append(total[:, self.cuts])

    def run(self, anchor: int, start: int, end: int, left_out: slice, keep) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the rows from ``start`` to ``end`` that ``keep`` never drops."""
        rows, scores, at = None, 0, 0
        for step, to in enumerate(self.cuts):
            dims = self.order[anchor, at:to]
            part = self.columns[dims, start:end] if rows is None else self.columns[dims[:, None], rows]
            scores = scores + self.vectors[anchor, dims] @ part
            if not at:
                scores[left_out] = -np.inf
            kept = keep(scores, self.rest[0][anchor, step], self.rest[1][anchor, step])
            if to == self.cuts[-1] or 2 * np.count_nonzero(kept) < len(kept):
                rows = np.flatnonzero(kept) + start if rows is None else rows[kept]
                scores = scores[kept]
            at = to
        return rows, scores.astype(np.float64)


def _find_positives(batches: Iterator[pa.RecordBatch], shared, n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` best rows of each anchor's own label in this task, the anchor left out."""
    found = {size: [(np.zeros(0), np.zeros(0, np.int64))] * len(a.ids) for size, a in shared.value.items()}
    for block in _blocks(batches):
        anchors = shared.value.get(len(block.columns))
        if anchors is None:
            continue
        scan, best = _Scan(block, anchors), found[len(block.columns)]
        starts, ends = (np.searchsorted(block.labels, anchors.labels, side) for side in ("left", "right"))
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            if start == end:
                continue
            ids = block.ids[start:end]
            itself = slice(*np.searchsorted(ids, [anchors.ids[i], anchors.ids[i] + 1]))
            known = _nth(best[i][0], n)

            def keep(scores, below, above, known=known):
                return scores + above >= max(known, _nth(scores, n) + below, np.finfo(np.float64).min)

            rows, scores = scan.run(i, start, end, itself, keep)
            scores, ids = np.concatenate([best[i][0], scores]), np.concatenate([best[i][1], block.ids[rows]])
            top = _best(scores, ids, n)
            best[i] = scores[top], ids[top]
    for size, best in found.items():
        counts = [len(s) for s, _ in best]
        columns = [np.repeat(shared.value[size].ids, counts), np.concatenate([i for _, i in best]), np.concatenate([s for s, _ in best])]
        names = ["anchor_id", "positive_id", "positive_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def _find_negatives(batches: Iterator[pa.RecordBatch], shared, n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` best rows of other labels in this task within each window of each anchor."""
    none = (np.zeros(0), np.zeros(0, np.int64))
    found = {size: [[none] * a.windows.shape[1] for _ in a.ids] for size, a in shared.value.items()}
    for block in _blocks(batches):
        anchors = shared.value.get(len(block.columns))
        if anchors is None:
            continue
        scan = _Scan(block, anchors)
        starts, ends = (np.searchsorted(block.labels, anchors.labels, side) for side in ("left", "right"))
        for i, best in enumerate(found[len(block.columns)]):
            windows = [(j, low, high) for j, (low, high) in enumerate(anchors.windows[i].tolist()) if low <= high]
            if not windows:
                continue
            wanted = [(max(low, _nth(best[j][0], n)), high) for j, low, high in windows]

            def keep(scores, below, above, wanted=wanted):
                kept = np.zeros(len(scores), bool)
                for low, high in wanted:
                    inside = scores[(scores + above <= high) & (scores + below >= low)]
                    kept |= (scores + above >= max(low, _nth(inside, n) + below)) & (scores + below <= high)
                return kept

            rows, scores = scan.run(i, 0, len(block.ids), slice(starts[i], ends[i]), keep)
            for j, low, high in windows:
                inside = (scores >= low) & (scores <= high)
                s = np.concatenate([best[j][0], scores[inside]])
                ids = np.concatenate([best[j][1], block.ids[rows[inside]]])
                top = _best(s, ids, n)
                best[j] = s[top], ids[top]
    for size, all_found in found.items():
        rows = [(a, j, s, ids) for a, best in zip(shared.value[size].ids.tolist(), all_found, strict=True) for j, (s, ids) in enumerate(best)]
        counts = [len(r[2]) for r in rows]
        columns = [
            np.repeat([r[0] for r in rows], counts),
            np.repeat([r[1] for r in rows], counts),
            np.concatenate([none[1], *(r[3] for r in rows)]),
            np.concatenate([none[0], *(r[2] for r in rows)]),
        ]
        names = ["anchor_id", "place", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def _first(rows: DataFrame, n: int, keys: list[str], score: str, by: str) -> DataFrame:
    """Add ``rank`` and keep the ``n`` best rows for each of ``keys``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), by)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    items: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``items`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner
    product of two vectors whose components are multiplied by ``SCALE`` and rounded
    down. An anchor's positives are its best other rows of the same label. For each,
    the result lists the best rows of other labels that score from ``least_percent``
    to ``most_percent`` of the positive. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or with one that is not finite,
    take no part, and vectors only meet others with as many dimensions. An id should
    be unique: an anchor that repeats counts once, by its smallest label and vector,
    other repeated rows count each. Scores are exact up to 2**53. An empty table, or
    one without anchors, gives an empty result.
    """
    spark = items.sparkSession
    items = items.select("vec_id", "label", "embedding")
    numbers = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    anchors = items.where(is_anchor & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & numbers)
    anchors = staged(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"), "anchors")
    values = anchors.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    rounds = -(-8 * values // ANCHOR_BYTES)
    mined = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for k in range(rounds):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == k).toArrow()
        groups = {v.shape[1]: Anchors(i, y, v, np.argsort(-np.abs(v), 1, kind="stable"), None) for i, y, v in _vectors(chosen)}
        shared = spark.sparkContext.broadcast(groups)
        near = items.mapInArrow(partial(_find_positives, shared=shared, n=positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        near = staged(_first(near, positives, ["anchor_id"], "positive_score", "positive_id").withColumnRenamed("rank", "place"), "positives")
        # As many rows as the round has anchors, times the number of positives.
        score = near.select("anchor_id", "place", "positive_score").toPandas()
        for size, group in groups.items():
            by_id = np.argsort(group.ids)
            mine = score[score["anchor_id"].isin(group.ids)]
            at = by_id[np.searchsorted(group.ids[by_id], mine["anchor_id"])], mine["place"].to_numpy() - 1
            s = mine["positive_score"].to_numpy()
            windows = np.full((len(group.ids), positives, 2), (1.0, 0.0))
            windows[(*at, 0)], windows[(*at, 1)] = -(-least_percent * s // 100), most_percent * s // 100
            groups[size] = group._replace(windows=windows)
        shared = spark.sparkContext.broadcast(groups)
        far = items.mapInArrow(partial(_find_negatives, shared=shared, n=negatives), "anchor_id bigint, place bigint, negative_id bigint, negative_score bigint")
        far = _first(far.withColumn("place", F.col("place") + 1), negatives, ["anchor_id", "place"], "negative_score", "negative_id")
        mined = mined.union(staged(near.join(far, ["anchor_id", "place"]).select(mined.columns), "hard-negatives"))
    return mined
