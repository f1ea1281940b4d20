"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: long) with the smallest node of its component: columns node and root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    rounds grow with the logarithm of the longest path, and no step gathers a
    node's neighbours in one place.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    known = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known:
            return edges.select(a.alias("node"), b.alias("root")).unionByName(edges.select(b.alias("node"), b.alias("root")).distinct())
        known = state
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
