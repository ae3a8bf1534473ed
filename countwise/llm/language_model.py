"""Score texts with a Katz back-off model of three words in a row.

Seen triples of words get Good-Turing discounted relative frequencies. The mass
this frees goes to unseen ones in proportion to the model of word pairs, which
backs off to single words in the same way; each step is normalised exactly. An
unknown word has the probability of a single occurrence.

Counts of words, and of pairs that begin with a very frequent word, are tables.
All other counts arise where texts are scored: every task packs its triples by the
hash of the middle word, so that one exchange brings together all pairs that begin
with it and all triples around it. Each text's share of the score goes back as sums.
Triples around a very frequent word are spread by the word before it, and by all
three words if that pair is very frequent too. What no part then knows on its own
is looked up in the tables, or added up over all parts before scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import staged
from countwise.llm.text_arrays import buffers, chunks, mix, words

#: Codes of the border before a text's first word and of the end that follows its last.
START, END = np.uint64(1), np.uint64(2)
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Words and pairs above this share of tokens (256 of each at most) are spread over all parts.
SPREAD = 2.0**-8
PAIRS_PER_PART = 1 << 21
#: A block of texts is sent once it holds so many pairs.
PAIRS_PER_BLOCK = 1 << 21
#: N-grams whose probabilities are worked out at once.
AT_ONCE = 1 << 18


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all texts, each text closed by ``END``, and the number of each token's text."""
    w = words(texts)
    n = np.diff(w.bounds)
    row = np.repeat(np.arange(len(n)), n + 1)
    code = np.full(len(row), END)
    ends = np.cumsum(n + 1) - 1
    inner = np.ones(len(row), bool)
    inner[ends] = False
    # 48 bits tell the words of any corpus apart, but for a few in a million.
    code[inner] = w.code >> np.uint64(16)
    return code, row


def lines_up(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token and the one before that; ``START`` stands before a text."""
    opens = np.concatenate([[True], row[1:] != row[:-1]])[: len(row)]
    before = np.where(opens, START, np.roll(code, 1))
    return before, np.where(opens, START, np.roll(before, 1))


def pair_code(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit codes of word pairs."""
    return mix(mix(first) + word)


def _count(batches: Iterator[pa.RecordBatch], firsts: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of words, or of pairs that begin with one of ``firsts``, summed within blocks of texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if held:
            first, word = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            code = word if firsts is None else pair_code(first, word)
            code, at, n = np.unique(code, return_index=True, return_counts=True)
            columns = [pa.array(x.view(np.int64)) for x in (code, first[at], word[at])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["code", "first", "word", "n"])

    for part in chunks(batches):
        code, row = tokens(part.column("text"))
        before = code
        if firsts is not None:
            before, _ = lines_up(code, row)
            chosen = np.isin(before, firsts)
            before, code = before[chosen], code[chosen]
        held.append((before, code))
        if sum(len(h[1]) for h in held) > PAIRS_PER_BLOCK:
            yield from flush()
    yield from flush()


def _publish(batches: Iterator[pa.RecordBatch], parts: int, words_: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Triples of blocks of texts, packed into one row for each part of the middle words' hashes.

    ``words_`` and ``pairs`` are the frequent ones, whose triples are spread. One more
    row for each block, without triples, lists its documents.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    ids: list[pa.Array] = []
    held_out: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    names = ["block", "part", "codes", "at", "text", "held_out", "doc_ids", "sizes"]
    kinds = [pa.string(), pa.int32(), *[pa.binary()] * 4, *[pa.list_(pa.int64())] * 2]

    def flush() -> Iterator[pa.RecordBatch]:
        if not ids:
            return
        after, text = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        before, earlier = lines_up(after, text)
        out = np.concatenate(held_out)
        documents = pa.concat_arrays(ids)
        block = f"{_stable_name(before, after)}-{len(text)}"
        place = before >> np.uint64(20)
        often = np.flatnonzero(np.isin(before, words_))
        context = pair_code(earlier[often], before[often])
        place[often] = np.where(np.isin(context, pairs), mix(context + after[often]), context)
        part = (place % np.uint64(parts)).astype(np.int32)
        del place, often, context
        by_part = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[by_part], np.arange(parts + 1))
        rows = []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            chosen = by_part[cuts[p] : cuts[p + 1]]
            # Each word is sent once, the most frequent first; triples refer to it by small numbers.
            triples = np.concatenate([earlier[chosen], before[chosen], after[chosen]])
            codes, at, n = np.unique(triples, return_inverse=True, return_counts=True)
            # Words of like frequency stay in order of their codes, so that differences are small.
            order = np.argsort(-np.frexp(n)[1], kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            packed = [_squeeze(np.diff(codes[order], prepend=np.uint64(0)), "<u8"), _squeeze(rank[at]), _squeeze(np.diff(text[chosen], prepend=np.uint16(0)))]
            rows.append([block, p, *packed, np.packbits(out[text[chosen]]).tobytes(), None, None])
        rows.append([block, len(text) % parts, None, None, None, out.tobytes(), documents.to_pylist(), np.concatenate(sizes).tolist()])
        ids.clear(), held_out.clear(), sizes.clear()
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for chunk in chunks(batches):
        if sum(map(len, ids)) + chunk.num_rows > 65_000 or sum(len(h[0]) for h in held) > PAIRS_PER_BLOCK:
            yield from flush()
        code, row = tokens(chunk.column("text"))
        held.append((code, (row + sum(map(len, ids))).astype(np.uint16)))
        ids.append(chunk.column("doc_id"))
        held_out.append(chunk.column("held_out").to_numpy(zero_copy_only=False).astype(bool))
        sizes.append(np.bincount(row, minlength=chunk.num_rows))
    yield from flush()


def _squeeze(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Compress whole numbers, mostly small ones: their high bytes lie together."""
    planes = numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _expand(packed: pa.Buffer, kind: str = "<u4") -> np.ndarray:
    n, width = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], width * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _stable_name(before: np.ndarray, after: np.ndarray) -> str:
    """Name of a block from its pairs, the same if its task runs again."""
    return f"{int((before * np.uint64(3)).sum()):016x}{int(mix(after + before).sum()):x}"


class Frequent(NamedTuple):
    """What parts cannot count on their own, about frequent words and pairs by their codes."""

    total: int
    #: How often each frequent word, or pair, stands before another word.
    words: dict[int, int]
    pairs: dict[int, int]
    #: For each frequent word: how many pairs that it begins occur once, twice and so on, and the share of their second words.
    followers: dict[int, list[float]]


def _grams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different words of a published ``table``, and all triples as three rows of numbers of words."""
    codes = [np.cumsum(_expand(packed, "<u8")) for packed in buffers(table.column("codes"))]
    words_ = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]))
    codes = [np.searchsorted(words_, c).astype(np.int32) for c in codes]
    grams = [np.zeros((3, 0), np.int32)]
    for which, packed in zip(codes, buffers(table.column("at")), strict=True):
        grams.append(which[_expand(packed)].reshape(3, -1))
    return words_, np.concatenate(grams, axis=1)


def _with_triples(table: pa.Table) -> pa.Table:
    return table.filter(table.column("codes").is_valid())


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` in order, and the number of each one among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    number = np.empty(len(keys), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], number


def _joined(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """One number for two, of which the second is below ``size``."""
    keys = first.astype(np.int64)
    keys *= size
    keys += second
    return keys


def _parted(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two numbers below ``size`` that ``keys`` stand for."""
    first = keys // size
    return first.astype(np.int32), (keys - first * size).astype(np.int32)


def _is_frequent(words_: np.ndarray, frequent: Frequent) -> np.ndarray:
    return np.isin(words_, np.array(list(frequent.words), np.int64).view(np.uint64))


class _Triples:
    """All triples of one part and the pairs within them, with counts from the training texts.

    A part holds millions of them, so numbers take no more bytes than they need.
    """

    def __init__(self, table: pa.Table):
        table = _with_triples(table)
        #: Different words; triples and pairs refer to them.
        self.words, grams = _grams(table)
        self.text = [np.cumsum(_expand(packed), dtype=np.uint16) for packed in buffers(table.column("text"))]
        flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(t)) for f, t in zip(buffers(table.column("held_out")), self.text, strict=True)]
        self._count(grams, np.concatenate([*flags, np.zeros(0, np.uint8)]) == 0)

    def _count(self, grams: np.ndarray, trained: np.ndarray) -> None:
        size = max(len(self.words), 1)
        earlier, before, after = grams
        if size**3 < 2**63:
            # Sorted triples have each context in one run.
            keys, self.triple = _numbered(_joined(_joined(earlier, before, size), after, size))
            context = keys // size
            last = (keys - context * size).astype(np.int32)
            opens = np.concatenate([[True], context[1:] != context[:-1]])[: len(context)]
            contexts, self.context = context[opens], np.cumsum(opens, dtype=np.int32) - 1
            del context, opens
        else:
            contexts, context = _numbered(_joined(earlier, before, size))
            keys, self.triple = _numbered(_joined(context, after, size))
            self.context, last = _parted(keys, size)
        self.context_words = _parted(contexts, size)
        #: ``triple`` is the one at each position; of each triple, ``context`` is its first two words and ``pair`` its last two.
        self.count = np.bincount(self.triple[trained], minlength=len(keys)).astype(np.int32)
        del keys, contexts
        keys, self.pair = _numbered(_joined(self.context_words[1][self.context], last, size))
        self.first, self.second = _parted(keys, size)
        self.pair_count = np.bincount(self.pair, self.count, len(keys)).astype(np.int64)

    def frequent_pairs(self, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that begin with a frequent word, and their codes."""
        at = np.flatnonzero(_is_frequent(self.words, frequent)[self.first])
        return at, pair_code(self.words[self.first[at]], self.words[self.second[at]])

    def complete(self, known: pa.Table, frequent: Frequent) -> None:
        """Fill in what other parts share: counts of single words, and of pairs that begin with a frequent word."""
        codes, n = known.column("code").to_numpy(), known.column("n").to_numpy()
        order = np.argsort(codes)
        codes, n = np.append(codes[order], 0), np.append(n[order], 0)

        def look_up(wanted: np.ndarray) -> np.ndarray:
            wanted = wanted.view(np.int64)
            at = np.searchsorted(codes[:-1], wanted)
            return np.where(codes[at] == wanted, n[at], 0)

        #: Words that are not in the table count as single occurrences.
        self.word_count = np.maximum(look_up(self.words), 1)
        at, wanted = self.frequent_pairs(frequent)
        self.own_pair = np.ones(len(self.first), bool)
        self.own_pair[at] = False
        self.pair_count[at] = look_up(wanted)
        #: How often each word, and each context of two words, stands before another word.
        self.first_count = np.bincount(self.first, self.pair_count, len(self.words))
        for i, word in enumerate(self.words.view(np.int64).tolist()):
            if word in frequent.words:
                self.first_count[i] = frequent.words[word]
        self.context_count = np.bincount(self.context, self.count, len(self.context_words[0]))
        # Both words of a frequent context are frequent.
        at = np.flatnonzero(_is_frequent(self.words, frequent)[self.context_words[1]])
        codes = pair_code(*(self.words[x[at]] for x in self.context_words)).view(np.int64)
        #: Frequent contexts in this part, by code.
        self.shared = {int(codes[i]): int(at[i]) for i in np.flatnonzero(np.isin(codes, list(frequent.pairs))).tolist()}
        for code, i in self.shared.items():
            self.context_count[i] = frequent.pairs[code]


def _wanted(frequent: Frequent):
    def wanted(table: pa.Table) -> pa.Table:
        """Codes of the second words and pairs of one part that are counted in tables."""
        words_, (_, before, after) = _grams(_with_triples(table))
        second = np.zeros(len(words_), bool)
        second[after] = True
        often = _is_frequent(words_, frequent)[before]
        first, last = _parted(np.unique(_joined(before[often], after[often], len(words_))), max(len(words_), 1))
        code = np.concatenate([words_[second], pair_code(words_[first], words_[last])]).view(np.int64)
        return pa.table({"part": pa.array(np.full(len(code), table.column("part")[0].as_py(), np.int32)), "code": code})

    return wanted


def discounts(kinds: list[float]) -> np.ndarray:
    """Good-Turing discount of each count, from how many n-grams occur once, twice and so on.

    Where few or odd counts give no discount between 0 and 1, ``r / (r + 1)`` takes its place.
    """
    n = np.array([0.0, *kinds])
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / max(n[1], 1)
    found = np.ones(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        turned = (r + 1) * n[r + 1] / (r * max(n[r], 1))
        d = (turned - top) / (1 - top) if top < 1 else 0.0
        found[r] = d if 0 < d < 1 else r / (r + 1)
    return found


def back_off(
    context: np.ndarray, count: np.ndarray, lower: np.ndarray, seen: np.ndarray, d: np.ndarray, shared: dict[int, list[float]]
) -> np.ndarray:
    """Probability of each n-gram's last word after its ``context``.

    ``count`` is the n-gram's, ``seen`` the context's, ``lower`` the last word's
    probability after a shorter context. For contexts in ``shared``, whose n-grams
    are not all here, it holds how many occur once, twice and so on, and the sum of
    their ``lower``.
    """
    size, used = len(seen), count > 0
    # One more than the count keeps some mass for unseen words even if nothing is discounted.
    freed, taken = np.ones(size), np.bincount(context[used], lower[used], size)
    spared = (1 - d[1:]) * np.arange(1, DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        freed += spared[r - 1] * np.bincount(context[count == r], minlength=size)
    for i, known in shared.items():
        freed[i], taken[i] = 1 + known[:DISCOUNTED] @ spared, known[DISCOUNTED]
    weight = np.where(seen > 0, freed / (seen + 1) / np.maximum(1 - taken, 1e-12), 1.0)
    p = np.empty(len(context))
    for at in range(0, len(p), AT_ONCE):
        here = slice(at, at + AT_ONCE)
        n, c = count[here], context[here]
        cut = d[np.where(n <= DISCOUNTED, n, 0)]
        p[here] = np.where(n > 0, cut * n / (seen[c] + 1), weight[c] * lower[here])
    return p


def _kinds(count: np.ndarray) -> np.ndarray:
    """How many of ``count`` are 1, 2 and so on, up to one more than is discounted."""
    return np.bincount(np.minimum(count, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].astype(float)


def _survey(frequent: Frequent):
    def survey(table: pa.Table, known: pa.Table) -> pa.Table:
        """Of one part: how many pairs and triples have each count, and the figures of frequent contexts.

        Such a context's figures are how many of its triples have each discounted count,
        then the summed counts of their last two words, apart for each discounted count.
        """
        triples = _Triples(table)
        triples.complete(known, frequent)
        codes, figures = [None], [np.concatenate([_kinds(triples.pair_count[triples.own_pair]), _kinds(triples.count)]).tolist()]
        for code, i in triples.shared.items():
            at = np.flatnonzero((triples.context == i) & (triples.count > 0))
            pairs = triples.pair_count[triples.pair[at]]
            sums = np.bincount(np.where(pairs <= DISCOUNTED, pairs, 0), pairs, DISCOUNTED + 1)
            codes.append(code)
            figures.append([*_kinds(triples.count[at])[:DISCOUNTED].tolist(), *sums.tolist(), 0.0])
        return pa.table({"code": pa.array(codes, pa.int64()), "figures": figures})

    return survey


def _score(frequent: Frequent):
    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        """Of one part: each text's sums over its triples."""
        triples = _Triples(table)
        triples.complete(known, frequent)
        survey = {r["code"]: np.array(r["figures"]) for r in table.column("survey")[0].as_py()}
        kinds = survey[None][: DISCOUNTED + 1] + sum(np.array(f[: DISCOUNTED + 1]) for f in frequent.followers.values())
        of_pairs, of_triples = discounts(kinds.tolist()), discounts(survey[None][DISCOUNTED + 1 :].tolist())
        single = triples.word_count / (frequent.total + 1)
        shared = {
            i: [*frequent.followers[word][:DISCOUNTED], frequent.followers[word][-1]]
            for i, word in enumerate(triples.words.view(np.int64).tolist())
            if word in frequent.followers
        }
        after_one = back_off(triples.first, triples.pair_count, single[triples.second], triples.first_count, of_pairs, shared)
        shared = {}
        for code, i in triples.shared.items():
            # A triple that was seen ends in a pair that was seen.
            mass = survey[code][DISCOUNTED : 2 * DISCOUNTED + 1] @ of_pairs / (triples.first_count[triples.context_words[1][i]] + 1)
            shared[i] = [*survey[code][:DISCOUNTED], mass]
        p = back_off(triples.context, triples.count, after_one[triples.pair], triples.context_count, of_triples, shared)
        np.log10(p, out=p)
        # Every word but the end stands before another, and as many texts begin as end.
        base, seen = np.log10(triples.first_count + 0.1), triples.first_count > 0
        out, at = [], 0
        texts = iter(triples.text)
        listed = table.select(["block", "held_out", "doc_ids", "sizes"])
        for r in listed.to_pylist():
            if r["sizes"] is not None:
                out.append([r["block"], None, None, None, None, r["held_out"], r["doc_ids"], r["sizes"]])
                continue
            text = next(texts)
            triple = triples.triple[at : at + len(text)]
            word = triples.first[triples.pair[triple]]
            at += len(text)
            # Triples of a part are in the order of their texts.
            opens = np.concatenate([[True], text[1:] != text[:-1]])
            found, which = text[opens], np.cumsum(opens) - 1
            sums = [np.bincount(which, x) for x in (p[triple], base[word], seen[word])]
            packed = [found.astype(np.uint16).tobytes(), sums[0].tobytes(), sums[1].tobytes(), sums[2].astype(np.uint32).tobytes()]
            out.append([r["block"], *packed, None, None, None])
        kinds = [pa.string(), *[pa.binary()] * 5, *[pa.list_(pa.int64())] * 2]
        columns = list(zip(*out, strict=True))
        names = ["block", "text", "score", "base", "known", "held_out", "doc_ids", "sizes"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return score


def _total(table: pa.Table) -> pa.Table:
    """Add up the parts' sums for the texts of one block."""
    rows = table.to_pylist()
    # Equal blocks share a name; their texts are equal too, so each gets an equal part of the sums.
    lists = [r for r in rows if r["sizes"] is not None]
    n = len(lists[0]["sizes"])
    sums = np.zeros((3, n))
    for r in rows:
        if r["sizes"] is None:
            text = np.frombuffer(r["text"], np.uint16)
            for k, (name, kind) in enumerate((("score", float), ("base", float), ("known", np.uint32))):
                sums[k, text] += np.frombuffer(r[name], kind)
    sums /= len(lists)
    return pa.table(
        {
            "doc_id": pa.array([i for r in lists for i in r["doc_ids"]], pa.int64()),
            "held_out": np.concatenate([np.frombuffer(r["held_out"], bool) for r in lists]),
            "n_tokens": pa.array([i for r in lists for i in r["sizes"]], pa.int64()),
            "n_known": np.tile(np.rint(sums[2]).astype(np.int64), len(lists)),
            "base": np.tile(sums[1], len(lists)),
            "score": np.tile(sums[0], len(lists)),
        }
    )


def _frequent(learned: DataFrame, vocabulary: DataFrame, total: int) -> tuple[Frequent, DataFrame]:
    """Figures of frequent words and pairs, and the counts of all pairs that begin with such a word."""
    words_ = {r["code"]: r["n"] for r in vocabulary.where(F.col("n") > SPREAD * total).collect()}
    # As many texts begin as end, and nothing follows an end.
    words_.pop(int(END), None)
    texts = vocabulary.where(F.col("code") == int(END)).agg(F.sum("n")).first()[0] or 0
    words_[int(START)] = texts
    firsts = np.array(sorted(words_), np.int64).view(np.uint64)
    counted = learned.mapInArrow(partial(_count, firsts=firsts), "code bigint, first bigint, word bigint, n bigint")
    pairs = staged(counted.groupBy("code", "first", "word").agg(F.sum("n").alias("n")), "pair-counts")
    contexts = {r["code"]: r["n"] for r in pairs.where((F.col("n") > SPREAD * total) & (F.col("word") != int(END))).collect()}
    start = np.array([START])
    contexts[int(pair_code(start, start).view(np.int64)[0])] = texts
    kinds = [F.count_if(F.col("n") == r).cast("double") for r in range(1, DISCOUNTED + 2)]
    single = vocabulary.select(F.col("code").alias("word"), F.col("n").alias("single"))
    followers = pairs.join(single, "word").groupBy("first").agg(F.array(*kinds, F.sum("single") / (total + 1)).alias("figures"))
    return Frequent(total, words_, contexts, {r["first"]: r["figures"] for r in followers.collect()}), pairs


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from rows for which ``held_out`` is false. ``score`` is the
    base-10 logarithm of a text's probability, its end included; ``base_score``
    that of a smoothed single-word model. Null texts count as empty, repeated
    rows count each time, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    learned = rows.where("not held_out").select("text")
    schema = "code bigint, first bigint, word bigint, n bigint"
    vocabulary = staged(learned.mapInArrow(_count, schema).groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    frequent, pairs = _frequent(learned, vocabulary, size["n"])
    often, often_pairs = (np.array(sorted(x), np.int64).view(np.uint64) for x in (frequent.words, frequent.pairs))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size["n"] // PAIRS_PER_PART)
    schema = "block string, part int, codes binary, at binary, text binary, held_out binary, doc_ids array<bigint>, sizes array<bigint>"
    # All uses below read the same exchange.
    published = rows.mapInArrow(partial(_publish, parts=parts, words_=often, pairs=often_pairs), schema).repartition("part")
    asked = published.groupBy("part").applyInArrow(_wanted(frequent), "part int, code bigint")
    counts = vocabulary.where("n > 1").unionByName(pairs.select("code", "n"))
    known = asked.join(counts, "code").select("part", "code", "n").groupBy("part")
    surveyed = published.groupBy("part").cogroup(known).applyInArrow(_survey(frequent), "code bigint, figures array<double>")
    figures = F.array(*(F.sum(F.col("figures")[i]) for i in range(2 * DISCOUNTED + 2))).alias("figures")
    survey = surveyed.groupBy("code").agg(figures).agg(F.collect_list(F.struct("code", "figures")).alias("survey"))
    # One row of at most 258 entries.
    scored = (
        published.join(F.broadcast(survey), F.lit(True))
        .groupBy("part")
        .cogroup(known)
        .applyInArrow(
            _score(frequent),
            "block string, text binary, score binary, base binary, known binary, held_out binary, doc_ids array<bigint>, sizes array<bigint>",
        )
    )
    totals = scored.groupBy("block").applyInArrow(
        _total, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
    )
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(size["n"] + 0.1 * (size["kinds"] + 1))))).alias("base_score"),
        "score",
    )
