"""Connected components of a graph that is only known as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with.

    ``edges`` has the bigint columns ``a`` and ``b``.  Every round links each
    node's larger neighbours to its smallest one, then its smaller neighbours
    and itself to the smallest, until every component is a star.  Rounds grow
    with the logarithm of the longest path.  A node of any degree is reduced to
    its minimum before it is joined, so Spark can split hot nodes.  Edges with a
    NULL end and self-loops are ignored.
    """
    links = stored(edges.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                   .distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(
            F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        large = stored(large, "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select("least", F.explode(F.array("low", "high")).alias("high"))
        links = stored(small.where("least < high").select(F.col("least").alias("low"), "high").distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
