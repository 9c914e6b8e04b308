"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step: link the neighbours of each node to the smallest of them and the node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger \
        else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Stored first, so that the join gets an exchange on each side and Spark may split the links of a hub.
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint()
    near = both.join(least, "a")
    out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")) if larger \
        else near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the nodes in ``links`` (a, b).

    Two steps alternate: each node's larger neighbours, then its smaller ones,
    are linked to the smallest node seen. The links turn into stars, in a number of
    rounds that grows with the logarithm of the graph. Each round is
    checkpointed, so a lost executor costs one round at most. Only one figure a round reaches the driver.
    """
    mark = F.bit_xor(F.xxhash64("a", "b"))
    links = links.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()  # each round reads them six times
    before = None
    while True:
        links = _towards_smallest(_towards_smallest(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), mark).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
