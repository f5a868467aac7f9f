"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (columns a and b); component is the smallest id reachable.

    Each round hangs the neighbours of a node on their smallest member, first
    the larger ones, then the smaller ones, until nothing moves. The number
    of rounds grows with the logarithm of the longest chain.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    known = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(lowest, "a")
        inner = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = inner.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
