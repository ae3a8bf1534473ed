"""Deal documents into shards of near-equal bytes by a histogram sort.

Every row gets a 63-bit sort key. Exact bytes per key range are counted across
all partitions, and only the ranges that hold a shard boundary are counted
again in finer steps, until each boundary meets the tolerance. Rows then move
once. The driver holds at most ``2**STEP_BITS`` sums for each boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.storage import staged

KEY_BITS = 63
STEP_BITS = 12
ROWS_PER_CELL = 20_000


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus 8 for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def sort_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Key from 0 to 2**63 - 1: 40 bits of the text's hash, then 23 of the id's.

    Equal texts lie side by side, so a shard mostly holds all copies of a text,
    and a text with very many copies can still be cut between shards.
    """
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 24)
    by_id = F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 23) - 1))
    return F.shiftleft(by_text, 23).bitwiseOR(by_id)


def splitters(keyed: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys at which the next shard begins.

    ``keyed`` has ``key`` and ``size``. The bytes below a splitter differ from
    an equal share by at most ``tolerance`` of a shard, or by one key's bytes.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    # Range of keys (number, at this width) -> bytes below it and the shards that begin in it.
    open_ranges = {0: (0, list(range(1, shards)))}
    shift = KEY_BITS
    while open_ranges and total:
        step = min(STEP_BITS, shift)
        parent = F.shiftright("key", shift) if shift < KEY_BITS else F.lit(0)
        shift -= step
        counted = (
            keyed.where(parent.isin(list(open_ranges)))
            .groupBy(F.shiftright("key", shift).alias("cell"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        cells = sorted((r["cell"], r["size"]) for r in counted)
        narrower: dict[int, tuple[int, list[int]]] = {}
        for number, (below, wanted) in open_ranges.items():
            inside = [c for c in cells if c[0] >> step == number]
            for cell, size in inside:
                here = [s for s in wanted if s not in found and s * total / shards <= below + size]
                for shard in here:
                    low, high = shard * total / shards - below, below + size - shard * total / shards
                    if shift == 0 or min(low, high) <= tolerance * total / shards:
                        found[shard] = (cell if low <= high else cell + 1) << shift
                    else:
                        narrower.setdefault(cell, (below, []))[1].append(shard)
                wanted = [s for s in wanted if s not in here]
                below += size
        open_ranges = narrower
    return [found[s] for s in sorted(found)]


def shard_of(key: str, bounds: list[int]) -> Column:
    """Number of the shard that holds ``key``."""
    if not bounds:
        return F.lit(0)
    # 2**63 can follow the last key; no row lies there.
    reached = [F.when(F.col(key) >= F.lit(b), 1).otherwise(0) for b in bounds if b < 2**63]
    return sum(reached, F.lit(0))


def assign_shards(
    docs: DataFrame, shards: int = 24, tolerance: float = 0.001, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Null texts count
    as empty, rows with a null id and repeated rows are placed like any other,
    and an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = staged(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            document_size(text).alias("size"),
            F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
            sort_key(doc_id, text).alias("key"),
        ),
        "shard-keys",
    )
    bounds = splitters(keyed, shards, tolerance)
    cells = max(1, keyed.count() // (shards * ROWS_PER_CELL) + 1)
    placed = keyed.withColumn("shard", shard_of("key", bounds)).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "key"), F.lit(cells))
    )
    # Rows are numbered within small cells; a cell starts where the cells before it end.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "doc_id")) - 1
    return (
        placed.withColumn("within", within)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot"))
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int = 24, tolerance: float = 0.001, files_per_shard: int = 8
) -> None:
    """Write whole rows into ``folder/shard=<n>``, ``files_per_shard`` files each, exchanging rows once."""
    keyed = docs.withColumn("key", sort_key()).withColumn("size", document_size())
    bounds = splitters(keyed.select("key", "size"), shards, tolerance)
    spread = F.pmod(F.col("key"), F.lit(files_per_shard))
    (
        docs.withColumn("key", sort_key())
        .withColumn("shard", shard_of("key", bounds))
        .repartition(shards * files_per_shard, "shard", spread)
        .drop("key")
        .write.mode("errorifexists")
        .partitionBy("shard")
        .parquet(folder)
    )
