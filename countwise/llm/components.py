"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import staged


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``u`` and ``v``) but the roots.

    ``root`` is the smallest node that can be reached. Both steps are repeated
    until every node hangs on its root; the number of rounds grows with the
    logarithm of the graph's size. Edges with a null end or equal ends are ignored.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("real"))
    edges = staged(edges.where("real").select("u", "v").distinct(), "component-edges")
    state = None
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = summary
        edges = staged(_among_smaller(_toward_smallest(edges)), "component-edges")
