"""Connected components of a graph of links, with state that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LINKS_PER_PARTITION = 500_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked to in any number of steps.

    ``links`` has ``a`` and ``b``; only linked nodes are returned.  Each pass links every
    neighbour of a node to the smallest of them, which shortens paths by half or more, until
    all links are stars around their smallest node.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = edges.agg(F.count("*"), F.lit(0)).first()
    while True:
        parts = 1 + state[0] // LINKS_PER_PARTITION  # there are few links beside what they link
        # Larger neighbours of each node go to its smallest neighbour, then smaller ones do.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a").select("a", F.col("least").alias("b"))).coalesce(parts)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least.select("a", F.col("least").alias("b"))).coalesce(parts).distinct().coalesce(parts).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
