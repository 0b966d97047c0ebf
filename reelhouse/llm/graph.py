"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the link columns ``a`` and ``b``; the root is the smallest node.

    Each pass first hangs a node's larger neighbours on its smallest one, then
    its smaller ones, until every node hangs on its root.  The passes grow with
    the logarithm of the longest chain.  Neighbour lists are never gathered:
    only their minimum is, so a node with very many links is no burden.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = small.unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
