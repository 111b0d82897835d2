"""How much follows from each node when every node points to at most one other, at any depth and with cycles.

Sums double their reach with every round: what lies within ``2 * n`` steps of a node is what lies within ``n`` steps of
it, and what lies within ``n`` steps of the nodes exactly ``n`` steps away.  A round is one aggregation and two
equi-joins, whatever the number of followers, and a chain of length ``n`` takes about ``log2(n)`` rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.operators.walk import walk_to_start


def sum_followers(edges: DataFrame, weights: list[str]) -> DataFrame:
    """For every ``node`` (unique), each of ``weights`` summed over the other nodes from which following ``parent`` leads to it.

    A ``parent`` is null or itself a node.  Nodes on a cycle follow from each other, but never from themselves.
    """
    edges = edges.select("node", "parent", *weights).checkpoint()
    cycles = _cycles(edges)
    # a cycle is opened at every node of it, which leaves only trees
    state = edges.join(cycles, "node", "left").select("node", F.when(F.col("cycle").isNull(), F.col("parent")).alias("ahead"), *weights).checkpoint()
    while not state.where(F.col("ahead").isNotNull()).isEmpty():
        gained = state.where(F.col("ahead").isNotNull()).groupBy(F.col("ahead").alias("node")).agg(*[F.sum(w).alias(f"_{w}") for w in weights])
        further = state.select(F.col("node").alias("ahead"), F.col("ahead").alias("_next"))
        state = state.join(gained, "node", "left").join(further, "ahead", "left").select(
            "node", F.col("_next").alias("ahead"), *[(F.col(w) + F.coalesce(f"_{w}", F.lit(0))).alias(w) for w in weights]
        ).checkpoint()
    trees = state.join(cycles, "node", "left")
    whole = trees.where(F.col("cycle").isNotNull()).groupBy("cycle").agg(*[F.sum(w).alias(f"_{w}") for w in weights])
    own = edges.select("node", *[F.col(w).alias(f"_own_{w}") for w in weights])
    return trees.join(whole, "cycle", "left").join(own, "node").select(
        "node", *[(F.coalesce(f"_{w}", w) - F.col(f"_own_{w}")).alias(w) for w in weights]
    )


def _cycles(edges: DataFrame) -> DataFrame:
    """The nodes that lie on a cycle, and the smallest node of theirs as ``cycle``."""
    endless = walk_to_start(edges).where(F.col("start").isNull()).select("node")
    state = edges.join(endless, "node", "left_semi").select("node", F.col("parent").alias("ahead"), F.col("node").alias("cycle")).checkpoint()
    for _ in range(state.count().bit_length()):  # more steps than there are nodes, so each ends on its cycle after a full turn
        further = state.select(F.col("node").alias("ahead"), F.col("ahead").alias("_next"), F.col("cycle").alias("_cycle"))
        state = state.join(further, "ahead").select("node", F.col("_next").alias("ahead"), F.least("cycle", "_cycle").alias("cycle")).checkpoint()
    return state.join(state.select(F.col("ahead").alias("node")).distinct(), "node", "left_semi").select("node", "cycle")
