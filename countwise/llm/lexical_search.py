"""Ranked full-text search over an index of compressed posting blocks.

The index is a table. Documents are gathered into segments, and each term of a
segment has its documents in blocks of ``BLOCK_POSTINGS``, with the block's highest
term frequency and shortest document beside them. These bound every score in the
block for any collection statistics, so an index stays valid while others are added.

A search reads only the blocks of its terms. Within a segment, terms are ordered by
the most they can add to a score. Those that together cannot lift a document into
the result are not essential: they never bring up new documents, and their blocks
are unpacked only where a document could still reach the result. What a task has
found in one segment sets the bar for its next ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import staged
from countwise.llm.text_arrays import chunks, words

BLOCK_POSTINGS = 128
#: A segment is closed once it holds so many terms, repeats included.
SEGMENT_TERMS = 1 << 22
#: Different terms of all items that are searched for at once.
TERMS_PER_ROUND = 1 << 20
#: Bytes between terms: everything in ASCII that is no letter or digit.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[128:] = BETWEEN_TERMS[48:58] = BETWEEN_TERMS[65:91] = BETWEEN_TERMS[97:123] = False
#: Stands for a null id, which follows all others.
NO_ID = np.iinfo(np.int64).max
#: One row for each block of a term, and one without a term for the documents of a segment.
INDEX = "segment bigint, term bigint, n bigint, last int, most int, shortest int, terms bigint, data binary"


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as groups of 7 bits, lowest first, the top bit set on all but the last byte; and where each begins."""
    values = values.astype(np.uint64)
    size = np.ones(len(values), np.int64)
    for k in range(1, 5):
        size += values >> np.uint64(7 * k) > 0
    starts = np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(starts[-1], np.uint8)
    for k in range(5):
        more = np.flatnonzero(size > k)
        out[starts[more] + k] = (values[more] >> np.uint64(7 * k)) & np.uint64(127) | np.where(size[more] > k + 1, 128, 0).astype(np.uint64)
    return out, starts


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_numbers` packed."""
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    values = (data[starts] & 127).astype(np.int64)
    for k in range(1, 5):
        more = np.flatnonzero(ends - starts >= k)
        if not len(more):
            break
        values[more] |= (data[starts[more] + k] & 127).astype(np.int64) << (7 * k)
    return values


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where any of the columns differs from the row before, the first included."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _segment(number: int, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of one segment from the term and document number of every occurrence, in document order."""
    names = [c.split()[0] for c in INDEX.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    about = [number, None, int((lengths > 0).sum()), None, None, None, int(lengths.sum()), ids.tobytes() + lengths.astype(np.int64).tobytes()]
    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(about, kinds, strict=True)], names)
    if not len(term):
        return
    order = np.argsort(term, kind="stable")
    term, doc = term[order], doc[order]
    at = _changes(term, doc)
    count = np.diff(np.append(at, len(term)))
    term, doc = term[at], doc[at]
    first = _changes(term)
    place = np.arange(len(term)) - np.repeat(first, np.diff(np.append(first, len(term))))
    block = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    gap = np.diff(doc, prepend=0)
    gap[block] = doc[block]
    data, starts = pack_numbers(np.stack([gap, count], 1).ravel())
    ends = np.append(block[1:], len(term))
    cuts = np.append(starts[2 * block], len(data)).astype(np.int32)
    columns = [
        np.full(len(block), number),
        term[block].view(np.int64),
        ends - block,
        doc[ends - 1],
        np.maximum.reduceat(count, block),
        np.minimum.reduceat(lengths[doc], block),
    ]
    arrays = [pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds[:6], strict=True)]
    packed = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(block), pa.int64()), packed], names)


def _index_batches(batches: Iterator[pa.RecordBatch], segment_terms: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    terms: list[np.ndarray] = []

    def closed() -> Iterator[pa.RecordBatch]:
        n = np.concatenate(lengths)
        yield from _segment(number, np.concatenate(ids), n, np.concatenate(terms), np.repeat(np.arange(len(n)), n))

    for part in chunks(batches):
        w = words(part.column("text"), BETWEEN_TERMS)
        ids.append(part.column("doc_id").fill_null(NO_ID).to_numpy())
        lengths.append(np.diff(w.bounds))
        terms.append(w.code)
        if sum(map(len, terms)) >= segment_terms:
            yield from closed()
            number += 1
            ids, lengths, terms = [], [], []
    if ids:
        yield from closed()


def build_index(docs: DataFrame, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """The index of ``doc_id`` and ``text``, as a table with the columns ``INDEX``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A to Z are lower-cased. Every row is a document of its own, and null texts
    have no terms. The table is written once; save it elsewhere to keep it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return staged(docs.mapInArrow(partial(_index_batches, segment_terms=segment_terms), INDEX), "search-index")


class _Lists(NamedTuple):
    """Blocks of a segment's terms, sorted by term and document."""

    term: np.ndarray
    last: np.ndarray
    bound: np.ndarray
    cuts: np.ndarray
    data: np.ndarray


class _Searcher:
    """Finds each item's ``k`` best documents, segment by segment.

    ``items`` holds each item's terms as places in the sorted ``terms``, whose ``weights`` lie beside them.
    """

    def __init__(self, query: dict, k: int):
        self.terms, self.weights, self.items, self.k = query["terms"], query["weights"], query["items"], k
        self.docs, self.occurrences = query["docs"], query["occurrences"]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.items)

    def penalty(self, length: np.ndarray) -> np.ndarray:
        return 50 + 50 * length * self.docs // self.occurrences

    def part(self, count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 20 * penalty)

    def unpack(self, lists: _Lists, blocks: np.ndarray, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks of a term, and what the term adds to their scores."""
        if blocks[-1] - blocks[0] == len(blocks) - 1:
            data = lists.data[lists.cuts[blocks[0]] : lists.cuts[blocks[-1] + 1]]
        else:
            data = np.concatenate([lists.data[lists.cuts[b] : lists.cuts[b + 1]] for b in blocks.tolist()])
        gap, count = unpack_numbers(data).reshape(-1, 2).T
        doc = np.cumsum(gap)
        # A block begins with a whole number, not with a gap.
        first = np.arange(0, len(gap), BLOCK_POSTINGS)
        doc -= np.repeat(doc[first] - gap[first], np.diff(np.append(first, len(gap))))
        return doc, weight * self.part(count, self.penalties[doc])

    def read(self, rows: pa.Table) -> None:
        """Search one segment: its row of documents, then the blocks of all terms."""
        about = np.frombuffer(rows.column("data")[0].as_py(), np.int64).reshape(2, -1)
        ids, self.penalties = about[0], self.penalty(about[1])
        rows = rows.slice(1).combine_chunks()
        if not rows.num_rows:
            return
        packed = rows.column("data").combine_chunks().cast(pa.large_binary())
        cuts = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
        term, last, most, shortest = (rows.column(c).to_numpy() for c in ("term", "last", "most", "shortest"))
        which = np.searchsorted(self.terms, term)
        bound = self.weights[which] * self.part(most.astype(np.int64), self.penalty(shortest.astype(np.int64)))
        lists = _Lists(which, last, bound, cuts, np.frombuffer(packed.buffers()[2], np.uint8))
        starts = np.searchsorted(which, np.arange(len(self.terms) + 1))
        highest = np.zeros(len(self.terms), np.int64)
        present = np.flatnonzero(np.diff(starts))
        highest[present] = np.maximum.reduceat(bound, starts[present])
        whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for i, mine in enumerate(self.items):
            self.search(i, mine[highest[mine] > 0], lists, starts, highest, ids, whole)

    def search(
        self, item: int, mine: np.ndarray, lists: _Lists, starts: np.ndarray, highest: np.ndarray, ids: np.ndarray, whole: dict
    ) -> None:
        """Merge the segment's best documents for one item into those found before; ``whole`` keeps lists unpacked for other items."""
        scores, docs = self.found[item]
        bar = scores[-1] if len(scores) == self.k else 1
        mine = mine[np.argsort(highest[mine], kind="stable")]
        up_to = np.cumsum(highest[mine])
        essential = int(np.searchsorted(up_to, bar))
        total = np.zeros(len(ids), np.int64)
        for t in mine[essential:].tolist():
            if t not in whole:
                whole[t] = self.unpack(lists, np.arange(starts[t], starts[t + 1]), self.weights[t])
            doc, adds = whole[t]
            total[doc] += adds
        left = np.flatnonzero(total)
        for place in range(essential - 1, -1, -1):
            t, below = mine[place], up_to[place - 1] if place else 0
            if len(left) > self.k:
                bar = max(bar, np.partition(total[left], -self.k)[-self.k])
            left = left[total[left] + up_to[place] >= bar]
            if not len(left):
                return
            block = starts[t] + np.searchsorted(lists.last[starts[t] : starts[t + 1]], left)
            within = block < starts[t + 1]
            adds = np.where(within, lists.bound[np.minimum(block, starts[t + 1] - 1)], 0)
            reach = total[left] + adds + below >= bar
            left, block = left[reach], np.unique(block[reach & within])
            if len(block):
                doc, adds = whole[t] if t in whole else self.unpack(lists, block, self.weights[t])
                total[doc] += adds
        left = left[total[left] >= bar]
        scores, docs = np.concatenate([scores, total[left]]), np.concatenate([docs, ids[left]])
        best = np.lexsort((docs, -scores))[: self.k]
        self.found[item] = scores[best], docs[best]


def _search_batches(batches: Iterator[pa.RecordBatch], shared, k: int) -> Iterator[pa.RecordBatch]:
    searcher = _Searcher(shared.value, k)
    held: list[pa.RecordBatch] = []
    for batch in batches:
        segment = batch.column("segment").to_numpy()
        cuts = [*_changes(segment).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column("segment")[0].as_py() != segment[a]:
                searcher.read(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        searcher.read(pa.Table.from_batches(held))
    counts = [len(s) for s, _ in searcher.found]
    docs = np.concatenate([d for _, d in searcher.found])
    columns = [
        pa.array(np.repeat(np.arange(len(counts)), counts)),
        pa.array(docs, mask=docs == NO_ID),
        pa.array(np.concatenate([s for s, _ in searcher.found])),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        w = words(part.column("text"), BETWEEN_TERMS)
        row = np.repeat(np.arange(part.num_rows), np.diff(w.bounds))
        yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(row)), pa.array(w.code.view(np.int64))], ["item_id", "term"])


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of ``index`` for each item's ``text``.

    ``index`` is a table made by :func:`build_index`. A score sums, over the item's
    different terms, the term's rarity times its saturated frequency in the document,
    which counts less the longer the document is. Only documents with a score above 0
    are ranked; ties go to the smaller id, null ids come last.
    Rows that repeat an ``item_id`` are one item with the terms of them all. Items
    without text or without a match have no rows.
    """
    spark = index.sparkSession
    documents = index.where("term is null")
    size = documents.agg(F.sum("n").alias("docs"), F.sum("terms").alias("occurrences")).first()
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    wanted = staged(items.mapInArrow(_term_batches, "item_id bigint, term bigint").distinct(), "search-terms")
    rounds = -(-wanted.count() // TERMS_PER_ROUND) if size["docs"] else 0
    ranked = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for r in range(rounds):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == r)
        # A round's terms are few enough to be sent to every task.
        blocks = index.join(F.broadcast(chosen.select("term").distinct()), "term", "left_semi").select(index.columns)
        blocks = staged(blocks, "search-blocks")
        frequency = blocks.groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").toPandas()
        terms = frequency["term"].to_numpy(np.int64)
        weights = [math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * n + 1))) for n in frequency["n"].tolist()]
        pairs = chosen.orderBy("item_id", "term").toArrow()
        names = pairs.column("item_id").combine_chunks()
        term = pairs.column("term").to_numpy()
        cuts = _changes(names.fill_null(0).to_numpy(), names.is_null().to_numpy(zero_copy_only=False))
        known = [t[np.isin(t, terms)] for t in np.split(term, cuts[1:])]
        query = {"terms": terms, "weights": np.array(weights, np.int64), "items": [np.searchsorted(terms, t) for t in known]}
        shared = spark.sparkContext.broadcast({**query, **size.asDict()})
        segments = blocks.union(documents).repartition("segment").sortWithinPartitions("segment", "term", "last")
        found = segments.mapInArrow(partial(_search_batches, shared=shared, k=k), "item bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = staged(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "search-results")
        # One name for each item of the round.
        numbered = spark.createDataFrame(pa.table({"item": pa.array(range(len(cuts))), "item_id": names.take(pa.array(cuts))}))
        ranked = ranked.union(best.join(F.broadcast(numbered), "item").select(ranked.columns))
    return ranked
