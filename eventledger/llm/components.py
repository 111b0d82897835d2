"""Connected components of a link table, by alternating star contractions, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (smallest node reachable) for links ``a``, ``b``.

    Every round ties each node's larger neighbours, then its smaller ones, to the smallest neighbour, until only stars
    are left.  A node with very many links costs partial minima and a join that Spark can split, not one task.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(low, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(low).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
