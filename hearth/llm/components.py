"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.rows import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node connected with each node of ``edges`` (``a, b``).

    Large-star and small-star steps in turn hang every node on the smallest
    one it knows, until nothing changes: some log(n) rounds, each with as many
    edges as there are nodes or fewer than before. Every round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    size = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := size(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.filter("a != b").distinct()
        # now every edge leads from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
        edges = stored(small.filter("a != b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
