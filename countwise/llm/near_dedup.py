"""Similarity join of documents on the Jaccard index of their word shingles.

Two sets with a Jaccard index of at least ``PERCENT`` differ in few members, so
if the universe of shingles is hashed into more segments than that, one segment
at least holds the same members in both sets. Sizes are handled in bands, since
larger sets may differ in more members. Each document publishes, per band:

- the subset in each segment, leaving out shingles that very many documents share;
- where that leaves too few segments, all subsets and their one-deletion
  neighbourhoods, which also match when a segment differs by one member;
- where even these are too few, single shingles, as many as must overlap.

Each step costs more keys than the one before and is taken only by documents
that need it. Two similar documents always publish a common key at the first
step that covers one of them.

Most keys belong to one set alone. A first exchange carries bare keys and the
digests of their sets, to find those that sets share; only these meet again,
now with what is needed to compare their documents. Pairs that share a key are
compared by a short profile first, counts of shingles by hash, whose distance can
only be smaller than that of the sets. Texts are read for the remaining pairs alone.

In large groups of near copies, some pairs are joined through others without being
compared. So links are counted last: all sets of a component are compared with each
other, as products of matrices, which give numbers of links instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.components import connected
from countwise.llm.storage import sent_if_few, staged
from countwise.llm.text_arrays import Words, buffers, chunks, mix, words

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 18
#: A shingle is common if its counter exceeds this share of documents and four times the mean counter.
COMMON = 0.005
#: Bare keys, about one for each shingle, take little room; those that sets share bring profiles along.
SHINGLES_PER_PART = 1 << 22
#: A part's keys are compared in slices by so many of their high bits.
SLICE_BITS = 3
KEYS_PER_PART = 1 << 21
#: Bytes of a document's profiles: for the first round, and for the few documents that meet again.
PROFILES = {"profile": 32, "wider": 256}
#: Before texts are read, pairs are compared again by profiles with a byte for so many shingles.
SHINGLES_PER_BYTE = 5
WIDE_PROFILE = (64, 1 << 16)
#: A task sends its keys once it holds so many.
KEYS_PER_BLOCK = 1 << 19
#: Groups up to this size are compared as a whole, four times larger ones in each later round.
WHOLE_GROUP = 4096
#: To count links, components are cut into blocks of about so many sets and shingles; any two blocks meet.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
#: Shingles that are compared at once, as columns of a matrix.
COLUMNS = 4096
BAND_STARTS = [1]
while BAND_STARTS[-1] < 1 << 40:
    BAND_STARTS.append(max(BAND_STARTS[-1] + 1, BAND_STARTS[-1] * 3 // 2))
_BANDS = np.array(BAND_STARTS)


def shingle_sets(w: Words) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a text with fewer words is one shingle."""
    code, bounds = w.code, w.bounds
    windows = np.zeros(0, np.uint64)
    if len(code) >= SHINGLE_WORDS:
        last = len(code) - SHINGLE_WORDS + 1
        windows = code[:last]
        for k in range(1, SHINGLE_WORDS):
            windows = mix(windows * np.uint64(31) + code[k : last + k])
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(windows[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = mix(short * np.uint64(37) + code[k])
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _digest(s: np.ndarray) -> int:
    """Number that stands for a whole set: equal for equal sets."""
    return int(mix(np.array([mix(s).sum(dtype=np.uint64) ^ mix(mix(s + np.uint64(1))).sum(dtype=np.uint64)]))[0] >> np.uint64(1))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_shingles, digest`` and profiles of each row, then the counters of shingles common in this task."""
    counters, seen = np.zeros(COUNTERS, np.int64), 0
    names = ["doc_id", "n_shingles", "digest", "counter", "n", *PROFILES]
    for part in chunks(batches):
        sets = shingle_sets(words(part.column("text")))
        seen += len(sets)
        counters += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        sizes = pa.array([len(s) for s in sets], pa.int64())
        digests = pa.array([_digest(s) for s in sets], pa.int64())
        none = pa.nulls(len(sets), pa.int64())
        profiles = [pa.array([row.tobytes() for row in profile(sets, width)], pa.binary()) for width in PROFILES.values()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, digests, none, none, *profiles], names)
    high = np.flatnonzero(counters > max(2.0, COMMON / 2 * seen, 2 * counters.mean()))
    none = pa.nulls(len(high), pa.int64())
    empty = [pa.nulls(len(high), pa.binary())] * len(PROFILES)
    yield pa.RecordBatch.from_arrays([none, none, none, pa.array(high), pa.array(counters[high]), *empty], names)


def _segment_sums(flat: np.ndarray, owner: np.ndarray, segments: np.ndarray, used: np.ndarray):
    """Sum and count of the ``used`` hashes in every segment; ``segments`` holds each set's number of segments."""
    first = np.concatenate([[0], np.cumsum(segments)])
    at = first[owner] + ((flat >> np.uint64(18)) % segments[owner].astype(np.uint64)).astype(np.int64)
    sums, n = np.zeros(first[-1], np.uint64), np.bincount(at[used], minlength=first[-1])
    np.add.at(sums, at[used], mix(flat[used]))
    return sums, n, at, first


def profile(sets: list[np.ndarray], width: int) -> np.ndarray:
    """Each set's members counted by hash, as bytes that wrap around."""
    if not sets:
        return np.zeros((0, width), np.uint8)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    at = row * width + ((np.concatenate(sets) >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
    return np.bincount(at, minlength=len(sets) * width).astype(np.uint8).reshape(-1, width)


def may_be_similar(size_a: np.ndarray, size_b: np.ndarray, profile_a: np.ndarray, profile_b: np.ndarray) -> np.ndarray:
    """False only for pairs whose sets differ in too many members."""
    apart = np.abs((profile_a - profile_b).view(np.int8).astype(np.int16)).sum(-1)
    return apart * (100 + PERCENT) <= (size_a + size_b) * (100 - PERCENT)


def keys_of(sets: list[np.ndarray], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of all sets and the set each key belongs to. Similar sets share one at least."""
    sizes = np.array([len(s) for s in sets], np.int64)
    keys, owners = [], []
    own = np.searchsorted(_BANDS, sizes, "right") - 1
    for band in (own, own + 1):
        # The band of the larger set of a pair counts, so small sets also take part in the next one.
        chosen = np.flatnonzero((sizes > 0) & ((band == own) | (100 * sizes >= PERCENT * _BANDS[band])))
        if not len(chosen):
            continue
        flat = np.concatenate([sets[i] for i in chosen])
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        bands = band[chosen]
        differ = 2 * (_BANDS[bands + 1] - 1) * (100 - PERCENT) // (100 + PERCENT)

        def publish(step: int, sums: np.ndarray, place: np.ndarray, who: np.ndarray, bands=bands, chosen=chosen) -> None:
            salt = (place + (bands[who] << 40) + (step << 50)).astype(np.uint64)
            keys.append(mix(sums + mix(salt)))
            owners.append(chosen[who])

        segments = differ + 1 + (differ + 6) // 12
        sums, n, _, first = _segment_sums(flat, owner, segments, ~common[flat % np.uint64(COUNTERS)])
        who = np.repeat(np.arange(len(chosen)), segments)
        full = np.flatnonzero(n)
        publish(0, sums[full], full - first[who[full]], who[full])
        short = np.bincount(who[full], minlength=len(chosen)) < differ + 1
        if not short.any():
            continue

        segments = np.where(short, (13 * (differ + 1) + 19) // 20, 1)
        sums, n, at, first = _segment_sums(flat, owner, segments, short[owner])
        who = np.repeat(np.arange(len(chosen)), segments)
        full = np.flatnonzero(n)
        publish(1, sums[full], full - first[who[full]], who[full])
        less = np.flatnonzero(short[owner] & (n[at] > 1))
        publish(1, sums[at[less]] - mix(flat[less]), at[less] - first[owner[less]], owner[less])
        covered = np.bincount(who, np.minimum(n, 2), len(chosen))
        for i in np.flatnonzero(short & (covered < differ + 1)).tolist():
            s = sets[chosen[i]]
            overlap = s[: len(s) - -(-PERCENT * len(s) // 100) + 1]
            publish(2, overlap, np.zeros(len(overlap), np.int64), np.full(len(overlap), i), np.zeros_like(bands))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


#: Columns of published keys: for each part of the key space the keys, the
#: document of each, and these documents' digests.
PUBLISHED = ["part", "keys", "docs", "digests"]


def _publish(batches: Iterator[pa.RecordBatch], common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Keys of each task's texts, packed into one row for each part of the key space.

    Equal sets share a digest; only the first of them in a task publishes keys.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    digests: list[int] = []
    seen: set[int] = set()

    def flush() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        keys, docs = np.concatenate([k for k, _ in held]), np.concatenate([d for _, d in held]).astype(np.uint16)
        part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows: list[list] = [[] for _ in PUBLISHED]
        known = np.array(digests, np.int64)
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            chosen = order[cuts[p] : cuts[p + 1]]
            used, which = np.unique(docs[chosen], return_inverse=True)
            packed = (keys[chosen].astype(np.uint32), which.astype(np.uint16), known[used])
            for column, value in zip(rows, [p, *(x.tobytes() for x in packed)], strict=True):
                column.append(value)
        held.clear(), digests.clear()
        kinds = [pa.int32(), *[pa.binary()] * (len(PUBLISHED) - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], PUBLISHED)

    for chunk in chunks(b.filter(b.column("doc_id").is_valid()) for b in batches):
        mine = {}
        for s in shingle_sets(words(chunk.column("text"))):
            digest = _digest(s)
            if digest not in seen:
                seen.add(digest)
                mine[digest] = s
        if len(digests) + len(mine) > 65_000 or sum(len(k) for k, _ in held) > KEYS_PER_BLOCK:
            yield from flush()
        keys, owner = keys_of(list(mine.values()), common)
        held.append((keys, owner + len(digests)))
        digests += mine
    yield from flush()


def _shared(table: pa.Table) -> pa.Table:
    """Of one part of the key space: each set's keys that other sets have too.

    Keys are sorted a slice at a time, so that a task holds little beside what it reads.
    """
    kinds = {"keys": np.int32, "docs": np.uint16, "digests": np.int64}
    blocks = list(zip(*([np.frombuffer(b, kind) for b in buffers(table.column(c))] for c, kind in kinds.items()), strict=True))

    def repeated(key: np.ndarray) -> np.ndarray:
        again = key[1:] == key[:-1]
        return np.concatenate([[False], again]) | np.concatenate([again, [False]])

    found = []
    for high in range(-(1 << SLICE_BITS - 1), 1 << SLICE_BITS - 1):
        chosen = [np.flatnonzero(keys >> (32 - SLICE_BITS) == high) for keys, _, _ in blocks]
        key = np.concatenate([keys[at] for at, (keys, _, _) in zip(chosen, blocks, strict=True)])
        if not len(key):
            continue
        owner = np.concatenate([digests[docs[at]] for at, (_, docs, digests) in zip(chosen, blocks, strict=True)])
        order = np.argsort(key, kind="stable")
        order = order[repeated(key[order])]
        key, owner = key[order], owner[order]
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])[: len(key)]
        key, owner = key[new], owner[new]
        if len(key):
            found.append([x[repeated(key)] for x in (key, owner)])
    key, owner = (np.concatenate(x) for x in zip((np.zeros(0, np.int32), np.zeros(0, np.int64)), *found, strict=True))
    order = np.argsort(owner, kind="stable")
    digest, starts = np.unique(owner[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)), pa.int32()), pa.array(key[order]))
    return pa.table({"digest": digest, "part": pa.array(np.full(len(digest), table.column("part")[0].as_py(), np.int32)), "keys": lists})


def _merged(runs: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Join groups that share at least half of their documents.

    Near copies meet under very many keys; joined groups compare them once.
    """
    group_of = np.full(size, -1)
    members: list[list[np.ndarray]] = []
    for d in sorted(runs, key=len, reverse=True):
        known = group_of[d]
        if (known >= 0).any():
            group, n = max(zip(*np.unique(known[known >= 0], return_counts=True), strict=True), key=lambda x: x[1])
        else:
            group, n = len(members), 0
        if 2 * n < len(d):
            group = len(members)
            members.append([])
        members[group].append(d)
        group_of[d[known < 0]] = group
    return [np.unique(np.concatenate(m)) for m in members]


def _meeting(round_: int):
    """The grouped function of one round; Spark reads its argument types."""

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, round_)

    return meet


def _meet(table: pa.Table, round_: int) -> pa.Table:
    """Candidate pairs ``a, b`` among documents that share a key but no label.

    A large group with many likely pairs first compares all others with one
    member; ``b`` is null for those documents that must then meet again. The
    number of pairs allowed grows each round, so every pair is compared or
    joined through others in the end.
    """
    ids, labels, sizes = (table.column(c).to_numpy() for c in ("doc_id", "label", "n_shingles"))
    profiles = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8).reshape(len(ids), -1)
    keys = table.column("keys").combine_chunks()
    key = keys.flatten().to_numpy()
    doc = np.repeat(np.arange(len(ids)), keys.value_lengths().to_numpy())
    order = np.argsort(key, kind="stable")
    again = key[order][1:] == key[order][:-1]
    shared = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]
    key, doc = key[shared], doc[shared]
    order = np.lexsort((ids[doc], labels[doc], key))
    key, doc = key[order], doc[order]
    # The first round labels equal sets alike: one document speaks for all of them.
    same = (key[1:] == key[:-1]) & (labels[doc[1:]] == labels[doc[:-1]])
    same &= (ids[doc[1:]] == ids[doc[:-1]]) | (round_ == 0)
    kept = np.concatenate([[True], ~same])[: len(key)]
    key, doc = key[kept], doc[kept]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    size = np.diff(np.concatenate([starts, [len(key)]]))

    def likely(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (labels[x] != labels[y]) & may_be_similar(sizes[x], sizes[y], profiles[x], profiles[y])

    two = starts[size == 2]
    x, y = doc[two], doc[two + 1]
    close = likely(x, y)
    left, right, waiting = [x[close]], [y[close]], []
    runs = [doc[a : a + n] for a, n in zip(starts[size > 2].tolist(), size[size > 2].tolist(), strict=True)]
    for d in _merged([d for d in runs if labels[d[0]] != labels[d[-1]]], len(ids)):
        n = len(d)
        found, allowed = [], (4 + 2 * n) * 4**round_
        if n <= WHOLE_GROUP * 4**round_:
            for k in range(n - 1):
                rest = d[k + 1 :]
                found.append(np.stack([np.broadcast_to(d[k], len(rest)), rest])[:, likely(d[k], rest)])
                allowed -= found[-1].shape[1]
                if allowed < 0:
                    break
        else:
            allowed = -1
        if allowed >= 0:
            left.append(np.concatenate([f[0] for f in found]))
            right.append(np.concatenate([f[1] for f in found]))
        else:
            by = ids[d].astype(np.uint64)
            hub = d[np.argmin(mix(by + np.uint64(round_)) if round_ else by)]
            others = d[likely(hub, d)]
            left.append(np.full(len(others), hub))
            right.append(others)
            waiting.append(d)
    a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
    pairs = pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).group_by(["a", "b"]).aggregate([])
    if waiting:
        more = np.unique(ids[np.concatenate(waiting)])
        pairs = pa.concat_tables([pairs.select(["a", "b"]), pa.table({"a": more, "b": pa.nulls(len(more), pa.int64())})])
    return pairs.select(["a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose Jaccard index is high enough."""
    sets: dict[int, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            ends = [part.column(c).to_pylist() for c in ("a", "b")]
            both = []
            for doc, text in zip(ends, ("text_a", "text_b"), strict=True):
                # Ids can repeat with other texts, so a set is kept by its text.
                texts = [hash(t) for t in part.column(text).to_pylist()]
                new = [i for i, t in enumerate(texts) if t not in sets]
                if new:
                    made = shingle_sets(words(part.column(text).take(pa.array(new))))
                    sets.update((texts[i], s) for i, s in zip(new, made, strict=True))
                both.append([sets[t] for t in texts])
            linked = []
            for x, y in zip(*both, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
            if sum(map(len, sets.values())) > 1 << 22:
                sets.clear()
            yield part.select(["a", "b"]).filter(pa.array(linked))


def _profile_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, size, profile``: a profile wide enough for the size of each text's set, a power of two of bytes."""
    for part in chunks(batches):
        sets = shingle_sets(words(part.column("text")))
        widths = [1 << int(np.clip(len(s) // SHINGLES_PER_BYTE, *WIDE_PROFILE) - 1).bit_length() for s in sets]
        packed = [profile([s], w).tobytes() for s, w in zip(sets, widths, strict=True)]
        columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "profile"])


def _keep_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose wide profiles are close enough; the wider one is folded to the other's width."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "profile_a", "profile_b")), strict=True)
        likely = []
        for size_a, size_b, *both in rows:
            width = min(map(len, both))
            x, y = (np.frombuffer(p, np.uint8).reshape(-1, width).sum(0, dtype=np.uint8) for p in both)
            likely.append(bool(may_be_similar(size_a, size_b, x, y)))
        yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))


def _of_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``texts`` that any of the ``pairs`` names."""
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return texts.join(sent_if_few(ends), "doc_id", "left_semi")


def _links(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs among candidates ``a, b`` that are similar, as ``u, v``."""
    pairs = staged(found.where("b is not null").distinct(), "similar-candidates")
    texts = staged(_of_pairs(docs, pairs), "similar-texts")
    # Most pairs part here, for a few hundred bytes each instead of two texts.
    profiles = staged(texts.mapInArrow(_profile_texts, "doc_id bigint, size bigint, profile binary"), "similar-profiles")
    for end in ("b", "a"):
        named = profiles.select(*(F.col(c).alias(n) for c, n in zip(profiles.columns, (end, f"size_{end}", f"profile_{end}"), strict=True)))
        pairs = pairs.join(named, end)
    pairs = staged(pairs.mapInArrow(_keep_likely, "a bigint, b bigint").distinct(), "similar-likely")
    texts = _of_pairs(texts, pairs)
    compared = (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .mapInArrow(_compare, "a bigint, b bigint")
    )
    return staged(compared.select(F.col("a").alias("u"), F.col("b").alias("v")).distinct(), "similar-links")


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``digest, shingles`` of each text."""
    for part in chunks(batches):
        sets = shingle_sets(words(part.column("text")))
        digests = pa.array([_digest(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([digests, pa.array([s.tobytes() for s in sets], pa.binary())], ["digest", "shingles"])


def similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each set of ``left`` and each of ``right``, whether their Jaccard index is high enough."""
    sizes = np.array([len(s) for s in (*left, *right)], np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    # Members of a single set are in no intersection.
    place = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        members = np.zeros((len(sizes), int(column[b - 1]) + 1 - first), np.float32)
        members[row[a:b], column[a:b] - first] = 1
        common += members[: len(left)] @ members[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return (common > 0) & (100 * common >= PERCENT * union)


def _count_links(table: pa.Table) -> pa.Table:
    """``digest, n_links``: similar documents of each set, from all pairs of blocks in ``table``."""
    component, low, high, block, digest, copies = (table.column(c).to_numpy() for c in ("component", "low", "high", "block", "digest", "copies"))
    packed = table.column("shingles")
    order = np.lexsort((digest, block, high, low, component))
    keys = np.stack([component, low, high, block, digest], 1)[order]
    # A record that comes twice brings its set twice.
    new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])
    order, keys = order[new], keys[new]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:, :3] != keys[:-1, :3]).any(1)]))
    found, links = [], []
    for rows in np.split(order, starts[1:]):
        sets = [np.frombuffer(packed[int(i)].as_py(), np.uint64) for i in rows]
        if low[rows[0]] == high[rows[0]]:
            linked = similar(sets, sets)
            np.fill_diagonal(linked, False)
            found.append(digest[rows])
            links.append(linked @ copies[rows])
            continue
        cut = int(np.searchsorted(block[rows], high[rows[0]]))
        if 0 < cut < len(rows):
            linked = similar(sets[:cut], sets[cut:])
            found.append(digest[rows])
            links += [linked @ copies[rows[cut:]], copies[rows[:cut]] @ linked]
    none = [np.zeros(0, np.int64)]
    return pa.table({"digest": np.concatenate(found or none), "n_links": np.concatenate(links or none).astype(np.int64)})


def _all_links(docs: DataFrame, sets: DataFrame, speakers: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, n_links`` of the documents that are similar to any other, equal texts included."""
    named = sets.where("n_shingles > 0 and doc_id is not null").select("digest", "doc_id").distinct()
    copies = named.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    members = speakers.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.select("digest", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component")).distinct()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1")
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(sizes.select("component", blocks.alias("blocks")), "component")
    members = staged(members.withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int")).join(copies, "digest"), "similar-members")

    met = members.agg(F.coalesce(F.sum(F.col("n_shingles") * F.col("blocks")), F.lit(0))).first()[0]
    places = max(docs.sparkSession.sparkContext.defaultParallelism, met // (2 * BLOCK_SHINGLES))
    texts = docs.join(sent_if_few(members.select("doc_id").distinct()), "doc_id", "left_semi")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    meeting = (
        texts.mapInArrow(_pack_sets, "digest bigint, shingles binary")
        .join(members, "digest")
        .select("component", "block", "digest", "copies", "shingles", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
        .withColumn("place", F.pmod(F.xxhash64("component", "low", "high"), F.lit(places)))
    )
    near = meeting.groupBy("place").applyInArrow(_count_links, "digest bigint, n_links bigint")
    equal = copies.where("copies > 1").select("digest", (F.col("copies") - 1).alias("n_links"))
    counted = near.union(equal).groupBy("digest").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")
    return named.join(counted, "digest").groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs`` (``doc_id`` integral, ``text``).

    ``component_id`` is the smallest id reachable over pairs of similar texts;
    ``n_links`` is the number of other documents with a similar or equal text. Null and
    wordless texts have no shingles and link with nothing. A repeated id stands
    for all its texts; rows without an id keep a null ``component_id``. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, digest bigint, counter bigint, n bigint, profile binary, wider binary"
    measured = staged(docs.mapInArrow(_measure, schema), "shingle-sets")
    sets = measured.where("counter is null").drop("counter", "n")
    size = sets.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("shingles")).first()
    least = max(2.0, COMMON * size["docs"], 4 * size["shingles"] / COUNTERS)
    common = np.zeros(COUNTERS, bool)
    counted = measured.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).where(F.col("n") > least)
    common[[r["counter"] for r in counted.collect()]] = True

    spark = docs.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, size["shingles"] // SHINGLES_PER_PART)
    with_copies = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("v"), F.count(F.lit(1)).alias("n"))
    edges = sets.join(with_copies.where("n > 1"), "digest").select(F.col("doc_id").alias("u"), "v")
    links = spark.createDataFrame([], "u bigint, v bigint")

    columns = ", ".join(f"{c} {'binary' if c != 'part' else 'int'}" for c in PUBLISHED)
    published = docs.mapInArrow(partial(_publish, common=common, parts=parts), columns)
    shared = staged(published.groupBy("part").applyInArrow(_shared, "digest bigint, part int, keys array<int>"), "similar-keys")
    # Few keys are shared, so they meet in fewer places: a pair is then reported less often.
    many = shared.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    places = max(spark.sparkContext.defaultParallelism, many // KEYS_PER_PART)
    placed = shared.groupBy("digest", (F.col("part") % places).alias("place")).agg(F.flatten(F.collect_list("keys")).alias("keys"))
    placed = staged(placed, "similar-places")
    # The document with the smallest id speaks for all of an equal set.
    speaks = with_copies.select("digest", F.col("v").alias("doc_id"))
    speakers = sets.join(speaks, ["digest", "doc_id"])
    about = speakers.select("digest", "doc_id", F.col("digest").alias("label"), "n_shingles", "profile")
    round_ = 0
    while True:
        met = placed.join(about, "digest").groupBy("place").applyInArrow(_meeting(round_), "a bigint, b bigint")
        found = staged(met, f"similar-pairs-{round_}")
        links = links.union(_links(found, docs))
        roots = connected(edges.union(links))
        waiting = found.where("b is null").select(F.col("a").alias("doc_id")).distinct()
        if waiting.isEmpty():
            break
        labels = waiting.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        labels = labels.select("doc_id", F.coalesce("root", "doc_id").alias("label"))
        about = staged(speakers.join(labels, "doc_id").select("digest", "doc_id", "label", "n_shingles", F.col("wider").alias("profile")), "similar-waiting")
        round_ += 1
    linked = _all_links(docs, sets, speakers, roots)
    return (
        sets.select("doc_id", "n_shingles")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(linked, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
