"""Vectorised views of Arrow text columns: words, their positions and their hashes.

Tasks that need every word of every text work on numpy arrays over the column's
UTF-8 bytes, a few hundred documents at a time, so memory stays bounded by the
chunk size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A task's arrays take up to forty times as much at their peak.
CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: white space, or everything in ASCII that is no letter.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = False

# Random odd 64-bit values, one per byte, from a fixed seed: every task must hash alike.
_BYTE_CODE = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a chunk of texts, in order; ``bounds[i]:bounds[i + 1]`` are those of row ``i``."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    hash_of: Hasher


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << max(n - 1, CHUNK_BYTES).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the row offsets into them; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Hasher:
    """64-bit hashes of any spans of ``data``: equal bytes give equal hashes, and
    different ones share one with a chance near 2**-60."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * power, out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        spans = (self.total[end] - self.total[start]) * self.inverse[start]
        return mix(spans + (end - start).astype(np.uint64))


def words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """Words of each text between ``gaps``, ASCII letters lower-cased.

    ``hash_of`` also hashes other spans of ``data``, such as parts of words.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, Hasher(data))
    gap = gaps[data]
    filled = np.flatnonzero(np.diff(offsets))
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[offsets[filled]] = True
    after[offsets[filled + 1] - 1] = True
    start = np.flatnonzero(before & ~gap)
    end = np.flatnonzero(after & ~gap) + 1
    hash_of = Hasher(data)
    return Words(hash_of(start, end), start, end, np.searchsorted(start, offsets), data, hash_of)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``, one row at least.

    After the last one, memory that Arrow keeps for later goes back to the system:
    Python workers outlive their tasks, and share a machine with those of the next step.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
        del batch
    pa.default_memory_pool().release_unused()


def buffers(column: pa.ChunkedArray) -> list[pa.Buffer]:
    """Values of a binary column where they lie, without a copy."""
    return [value.as_buffer() for value in column]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; rows without values give 0."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
