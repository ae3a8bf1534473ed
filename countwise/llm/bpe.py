"""Byte-pair encoding and decoding with a trained word-level vocabulary.

Words are encoded by speculation: the greedy longest tokens are proposed for all
new words in one pass, and vectorised checks test each adjacent pair of proposals
for a merge that should have crossed their border. Only words with a failing pair
are merged step by step. What stands between two spaces is encoded once and then
looked up by its hash. Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from countwise.llm.text_arrays import chunks, mix, text_bytes

WORD_END = "</w>"
#: The ids of so many runs, texts between spaces, are kept in about 40 MB.
CACHED_RUNS = 1_000_000
#: Texts are encoded together up to so many bytes.
TEXT_BYTES = 1 << 20
#: Added to the code point of a word's last symbol, so that tokens for word ends match only there.
LAST = 0x1000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it prints, otherwise the next free one from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


def _packed(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Tokens between consecutive ``bounds`` as packed ids."""
    buffers = [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(tokens.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _regrouped(ids: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Consecutive values of ``ids`` joined; ``bounds`` tells where each new value begins and ends."""
    _, offsets, data = ids.buffers()
    offsets = np.frombuffer(offsets, np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])


def _keys(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of strings: a sum of random numbers, one for each byte and its place."""
    data, start = text_bytes(strings)
    place = np.arange(len(data)) - np.repeat(start[:-1], np.diff(start))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix((place * 256 + data + 1).astype(np.uint64)), out=total[1:])
    return total[start[1:]] - total[start[:-1]]


class Encoder:
    """Encoding of texts exactly as the vocabulary's merge list defines it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or spec.get("decoder"):
            raise ValueError(f"{path} is not a word-level BPE vocabulary with {WORD_END} word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", object)
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.longest = max(map(len, self.ids))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(rf"\n|{split}")
        self.reserved = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._load_merges(model["merges"], size)
        self._load_symbols(size)
        self.forget()

    def forget(self) -> None:
        """Empty the cache: sorted hashes of runs, and the place in ``known`` of the ids of each."""
        # A space sets reserved strings apart from equal ones that lower-casing makes.
        keys = _keys(pa.array([" " + s for s in self.special], pa.large_string()))
        self.place = np.argsort(keys)
        self.keys = keys[self.place]
        self.known = _packed(np.array([*self.special.values()], "<u4"), np.arange(len(keys) + 1))

    def _load_symbols(self, size: int) -> None:
        """Tables of single bytes, and the automaton that finds the longest tokens."""
        symbols = _byte_symbols()
        self.code_points = np.array([ord(s) for s in symbols], "<u4")
        #: The token of each byte, within a word and at its end.
        self.inner = np.array([self.ids[s] for s in symbols])
        self.last = np.array([self.ids[s + WORD_END] for s in symbols])
        self.lengths = np.zeros(size, np.int64)
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self.ids.items():
            if token.endswith(WORD_END):
                token = token.removesuffix(WORD_END)
                token = token[:-1] + chr(ord(token[-1]) + LAST)
            self.lengths[i] = len(token)
            self.matcher.add_word(token, i)
        self.matcher.make_automaton()

    def _load_merges(self, merges: list, size: int) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        a = np.array([self.ids[x] for x, _ in pairs], np.int64)
        b = np.array([self.ids[y] for _, y in pairs], np.int64)
        made = np.array([self.ids[x + y] for x, y in pairs], np.int64)
        self.size, self.never, self.made = size, len(pairs), made
        order = np.argsort(a * size + b)
        self.merge_keys, self.merge_ranks = (a * size + b)[order], order
        #: For each token: the merge that makes it, and its two parts (-1: a single byte).
        self.rank = np.full(size, -1)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(pairs)), a, b
        if len(set(made.tolist())) < len(made) or (np.maximum(self.rank[a], self.rank[b]) >= np.arange(len(a))).any():
            raise ValueError("the merge list must build each token once, from tokens made before it")
        # A token can stand for its own text only if no earlier merge crosses the border of its parts.
        whole = np.ones(size, bool)
        whole[made] = self._compatible(a, b, own=True)
        for _ in range(self.longest):
            whole[made] &= whole[a] & whole[b]
        self.whole = whole

    def _merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x * self.size + y
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == key, self.merge_ranks[at], self.never)

    def _compatible(self, a: np.ndarray, b: np.ndarray, own: bool = False) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joined text is merged.

        While merging runs, the border lies between some right-hand part of
        ``a`` and some left-hand part of ``b``. Each part exists until the merge
        that absorbs it; a merge across the border wins if it comes before both.
        ``own`` ignores the merge of ``a`` with ``b`` themselves.
        """
        apart = np.ones(len(a), bool)
        limit = self._merge_rank(a, b) if own else np.full(len(a), self.never)
        rows, x, x_until = np.arange(len(a)), a, limit
        top = True
        while len(rows):
            part, y, y_until = np.arange(len(rows)), b[rows], limit[rows]
            first = top and own
            while len(part):
                merged = self._merge_rank(x[part], y)
                # Of equal merges the leftmost comes first.
                crosses = (merged < x_until[part]) & (merged <= y_until) & (merged < self.never)
                if not first:
                    apart[rows[part[crosses]]] = False
                first = False
                more = (self.left[y] >= 0) & ~crosses
                y_until = self.rank[y[more]]
                part, y = part[more], self.left[y[more]]
            more = (self.right[x] >= 0) & apart[rows]
            x_until = self.rank[x[more]]
            rows, x = rows[more], self.right[x[more]]
            top = False
        return apart

    def _propose(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Greedy longest tokens from left to right, of the words in ``data`` that end at ``ends``."""
        points = self.code_points[data]
        points[ends - 1] += LAST
        found = self.matcher.iter_long(points.tobytes().decode("utf-32-le"))
        return np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2)[:, 1]

    def _merge(self, data: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Exact merging of many words side by side: each round applies every
        word's earliest merge, everywhere in that word, until none has one left.

        Finished words leave early, as their numbers, their tokens and the bounds of each word's tokens.
        """
        token = self.inner[data]
        token[start[1:] - 1] = self.last[data[start[1:] - 1]]
        word = np.arange(len(start) - 1)
        ranks = np.full(len(token), self.never)
        ranks[:-1] = self._merge_rank(token[:-1], token[1:])
        ranks[start[1:] - 1] = self.never
        while len(word):
            earliest = np.minimum.reduceat(ranks, start[:-1])
            done = earliest == self.never
            if 4 * done.sum() >= len(done):
                sizes = np.diff(start)
                leaves = np.repeat(done, sizes)
                yield word[done], token[leaves], np.concatenate([[0], np.cumsum(sizes[done])])
                word, earliest, token, ranks = word[~done], earliest[~done], token[~leaves], ranks[~leaves]
                start = np.concatenate([[0], np.cumsum(sizes[~done])])
                if not len(word):
                    return
            at = np.flatnonzero((ranks == np.repeat(earliest, np.diff(start))) & (ranks < self.never))
            # In a run such as "aaa" merges overlap; the leftmost comes first, then every other one.
            run = np.concatenate([[True], np.diff(at) > 1])
            first = at[np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))]
            at = at[(at - first) % 2 == 0]
            token[at] = self.made[ranks[at]]
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            place = np.concatenate([[0], np.cumsum(kept)])
            start, at, token, ranks = place[start], place[at], token[kept], ranks[kept]
            # Only pairs with a new token have a new rank.
            last = np.zeros(len(token), bool)
            last[start[1:] - 1] = True
            ranks[at] = self.never
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            ranks[changed] = self._merge_rank(token[changed], token[changed + 1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Packed ids of each word."""
        data, start = text_bytes(words)
        tokens = self._propose(data, start[1:])
        ends = np.searchsorted(np.cumsum(self.lengths[tokens]), start[1:]) + 1
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        pairs, which = np.unique(tokens[at] * self.size + tokens[at + 1], return_inverse=True)
        good = self.whole[tokens]
        good[at] &= self._compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.zeros(len(words), bool)
        failed[np.searchsorted(ends, np.flatnonzero(~good), "right")] = True
        encoded, place = [_packed(tokens, np.concatenate([[0], ends]))], np.arange(len(words))
        sizes, again, n = np.diff(start), np.flatnonzero(failed), len(words)
        merged = self._merge(data[np.repeat(failed, sizes)], np.concatenate([[0], np.cumsum(sizes[again])]))
        for which, tokens, bounds in merged:
            encoded.append(_packed(tokens, bounds))
            place[again[which]] = np.arange(n, n + len(which))
            n += len(which)
        return pa.concat_arrays(encoded).take(pa.array(place))

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Packed ids of each run, a text without spaces and line ends."""
        found = self.pattern.findall("\n".join([*runs.to_numpy(zero_copy_only=False), ""]))
        found = pa.array(found, pa.large_string()).dictionary_encode()
        words, which = found.dictionary, found.indices
        # Every run ends where its line does.
        line_end = words.index("\n").as_py()
        ids = pc.if_else(pc.equal(words, "\n"), pa.scalar(b"", pa.large_binary()), self._encode_words(words))
        return _regrouped(ids.take(which), np.concatenate([[0], np.flatnonzero(which.to_numpy() == line_end) + 1]))

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        """Whether the cache lacks each of ``keys``."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)

    def ids_of(self, runs: pa.Array) -> pa.Array:
        """Packed ids of different ``runs``, from the cache or encoded together."""
        keys = _keys(runs)
        new = self._missing(keys)
        if len(self.keys) + new.sum() > CACHED_RUNS:
            self.forget()
            new = self._missing(keys)
        if new.any():
            place = np.concatenate([self.place, np.arange(len(self.known), len(self.known) + new.sum())])
            self.known = pa.concat_arrays([self.known, self._encode_runs(runs.filter(pa.array(new)))])
            both = np.concatenate([self.keys, keys[new]])
            order = np.argsort(both)
            self.keys, self.place = both[order], place[order]
        return self.known.take(pa.array(self.place[np.searchsorted(self.keys, keys)]))

    def lines(self, text: str) -> str:
        """What stands between spaces and line ends, which no word crosses, each on a line of its own."""
        # Lower-casing goes character by character: a capital sigma is never a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace(" ", "\n")

    def encode_all(self, texts: list[str]) -> pa.Array:
        """Packed ids of each text."""
        cut = []
        for text in texts:
            if self.reserved and self.reserved.search(text):
                pieces = self.reserved.split(text)
                cut.append("\n".join([" " + p if p in self.special else self.lines(p) for p in pieces]))
            else:
                cut.append(self.lines(text))
        runs = pc.split_pattern(pa.array(cut, pa.large_string()), "\n")
        found = runs.values.dictionary_encode()
        return _regrouped(self.ids_of(found.dictionary).take(found.indices), runs.offsets.to_numpy())

    def decode(self, packed: bytes) -> str:
        """Token strings joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(self.tokens[np.frombuffer(packed, "<u4")].tolist())


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    tool = encoder(path)
    for part in chunks(batches, text, TEXT_BYTES):
        packed = tool.encode_all([t or "" for t in part.column(text).to_pylist()])
        names = [c for c in part.schema.names if c != text]
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), packed.cast(pa.binary())], [*names, ids])


TEXTS_AT_ONCE = 256


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    tool = encoder(path)
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            texts = [tool.decode(p or b"") for p in part.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, its packed token ids.

    ``path`` names a vocabulary file present on every worker. A null or empty
    text has no tokens; other columns pass through unchanged, repeated rows
    included, but a column already called ``ids`` is replaced.
    """
    docs = docs.drop(ids)
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(ids, T.BinaryType())])
    return docs.mapInArrow(partial(_encode_batches, path=path, text=text, ids=ids), schema)


def decode(encoded: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``, the tokens of ``ids`` as one string; null ids give an empty one."""
    encoded = encoded.drop(text)
    schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])
    return encoded.mapInArrow(partial(_decode_batches, path=path, ids=ids, text=text), schema)
