"""Pack token sequences into as few fixed-size sequences as possible.

Best-fit runs in a hierarchy. Each partition packs its own pieces, longest
first, into the fullest bin with room. Nearly full bins are final. Underfull
bins become items themselves: they meet in fewer partitions and are packed
again, round by round, until one partition has seen them all or a round no
longer saves any bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.bpe import encode
from countwise.llm.storage import staged

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
NEARLY_FULL = 0.999
BINS_PER_TASK = 100_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, longest items first, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more tokens
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def _pack_partition(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add ``bin``, ``offset`` and the bin's ``fill`` to rows with a ``length`` and a ``part`` number."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    lengths = rows.column("length").to_numpy()
    bins, offsets = best_fit(lengths, capacity)
    fill = np.bincount(bins, lengths).astype(np.int64)[bins]
    names = (rows.column("part").to_numpy().astype(np.int64) << 32) + bins
    out = rows.drop_columns(["part"])
    for name, column in (("bin", names), ("offset", offsets), ("fill", fill)):
        out = out.append_column(name, pa.array(column))
    yield from out.to_batches(max_chunksize=65_536)


def _pack(rows: DataFrame, capacity: int) -> DataFrame:
    """Best-fit within each partition of ``rows``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", bin bigint, offset bigint, fill bigint"
    return rows.withColumn("part", F.spark_partition_id()).mapInArrow(partial(_pack_partition, capacity=capacity), schema)


def token_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` from ``doc_id`` and packed ``ids``.

    Each document ends with token ``end``. Only documents longer than
    ``capacity`` are cut, and only their last piece may be shorter.
    """
    ended = encoded.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end.to_bytes(4, "little"))).alias("ids")
    )
    last = F.floor((F.octet_length("ids") / 4 - 1) / capacity).cast("int")
    cut = ended.select("doc_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    content = F.substring("ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return cut.select("doc_id", "piece", content.alias("ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Pieces fill a sequence from 0 without gaps. Ties go to the earlier row,
    repeated rows are packed like any other, and no rows give no sequences.
    """
    local = staged(_pack(pieces, capacity), "packed-pieces")
    full = int(NEARLY_FULL * capacity)
    bins = local.where(F.col("fill") < full).groupBy("bin").agg(F.max("fill").alias("length"))
    waiting = staged(
        bins.select("length", F.array(F.struct(F.col("bin").alias("first"), F.lit(0).cast("long").alias("at"))).alias("held")),
        "packed-bins",
    )
    finished: list[DataFrame] = []
    count, tasks, round_ = waiting.count(), None, 1
    while count:
        # Eight partitions of the round before meet in one, unless that would overfill a task.
        tasks = max(1, -(-count // BINS_PER_TASK), (tasks or waiting.rdd.getNumPartitions()) // 8)
        met = _pack(waiting.repartition(tasks, F.col("held")[0]["first"]), capacity)
        inside = F.transform("held", lambda h: F.struct(h["first"].alias("first"), (h["at"] + F.col("offset")).alias("at")))
        merged = (
            met.select("bin", "fill", F.explode(inside).alias("h"))
            .groupBy("bin")
            .agg(F.max("fill").alias("length"), F.collect_list("h").alias("held"))
            .select("length", "held")
        )
        merged = staged(merged, f"packed-bins-{round_}")
        left = merged.where(F.col("length") < full)
        still = left.count()
        if tasks == 1 or still > 0.99 * count:
            finished.append(merged)
            break
        finished.append(merged.where(F.col("length") >= full))
        waiting, count, round_ = left, still, round_ + 1
    if not finished:
        return local.withColumnRenamed("bin", "sequence_id").drop("fill")
    moved = finished[0]
    for more in finished[1:]:
        moved = moved.unionByName(more)
    moved = moved.select(F.col("held")[0]["first"].alias("into"), F.explode("held").alias("h"))
    moved = moved.select("into", F.col("h.first").alias("bin"), F.col("h.at").alias("at"))
    return (
        local.join(moved, "bin", "left")
        .withColumn("sequence_id", F.coalesce("into", "bin"))
        .withColumn("offset", F.col("offset") + F.coalesce("at", F.lit(0)))
        .drop("bin", "fill", "into", "at")
    )


def pack(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document."""
    placed = pack_pieces(token_pieces(encode(docs.select("doc_id", "text"), path), capacity), capacity)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
