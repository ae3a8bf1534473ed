"""Set every row of a large table beside the row that follows it, without a sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Rows are ordered in ranges of about so many.
ROWS_PER_RANGE = 500
MOST_RANGES = 1 << 16


def _range_of(key: Column, starts: list[int]) -> Column:
    """Number of the ``starts`` at or below ``key``, by halving; nulls lie below all."""
    if not starts:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(known, at + step - 1) <= key, at + step).otherwise(at),
    )


def with_successors(rows: DataFrame, key: str, then: str) -> tuple[DataFrame, WindowSpec]:
    """``rows`` with a column ``guest``, and a window whose ``lead`` is the next row by descending ``key``.

    Rows that repeat a key (an integer) follow each other by ``then``, and null keys
    come last; the first row follows the last one. Rows move once, in ranges of the
    key. The first row of each range also appears as a guest at the end of the range
    before it: drop guests once ``lead`` is done.
    """
    ids = rows.select(F.col(key).cast("long").alias("key"))
    ranges = min(MOST_RANGES, ids.count() // ROWS_PER_RANGE + 1)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = ids.agg(F.percentile_approx("key", shares, max(10_000, 10 * ranges))).first()[0] if shares else None
    place = _range_of(F.col(key).cast("long"), sorted(set(cuts or [])))
    firsts = rows.groupBy(place.alias("range")).agg(F.max(F.col(key).cast("long")).alias("first")).orderBy("range").collect()
    # The range above comes before; the lowest one is followed by the highest again.
    hosts = [(r["first"], firsts[(i + 1) % len(firsts)]["range"]) for i, r in enumerate(firsts)]
    hosts = rows.sparkSession.createDataFrame(hosts, "_first bigint, _host int")
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_host").alias("range"), F.lit(True).alias("guest"))
    placed = (
        rows.join(F.broadcast(hosts), F.col(key).cast("long").eqNullSafe(F.col("_first")), "left")
        .withColumn("_place", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
        .select(*rows.columns, F.col("_place.range").alias("range"), F.col("_place.guest").alias("guest"))
    )
    return placed, Window.partitionBy("range").orderBy("guest", F.desc(key), then)
