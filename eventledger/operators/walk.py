"""Following parent links to the start of each chain, at any depth, with distributed joins.

``walk_to_start`` uses pointer jumping: every node keeps a pointer to an ancestor and the number of
steps to it, and each round replaces the pointer with the ancestor's own pointer, doubling the
distance covered.  A chain of length ``n`` resolves in about ``log2(n)`` rounds, each one equi-join on
the pointer.  Lineage is cut after every round with ``checkpoint()`` (the shared checkpoint folder), so
a lost executor recomputes at most one round.  Nodes that never reach a start lie on, or lead into, a
cycle and get nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventledger.session import ensure_checkpoint_dir


def walk_to_start(edges: DataFrame, missing_parent_kind: str = "dangling") -> DataFrame:
    """Start of the chain of every node.

    ``edges`` has one row per node: ``node`` (unique, non-null) and ``parent`` (nullable).  Returns
    ``node``, ``start`` (the last node reached), ``start_kind`` (``root`` when the start has no parent,
    ``missing_parent_kind`` when its parent is not a node) and ``distance`` (steps taken).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select("node", "parent")
    known = nodes.select(F.col("node").alias("_known"))
    with_flag = nodes.join(known, nodes["parent"] == known["_known"], "left")
    state = with_flag.select(
        "node",
        F.when(F.col("parent").isNull() | F.col("_known").isNull(), F.col("node")).otherwise(F.col("parent")).alias("anc"),
        F.when(F.col("parent").isNull() | F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("parent").isNull(), F.lit("root"))
        .when(F.col("_known").isNull(), F.lit(missing_parent_kind))
        .alias("kind"),
    ).checkpoint()
    total = state.count()
    rounds = int(math.ceil(math.log2(max(total, 2)))) + 2
    for _ in range(rounds):
        pending = state.filter(F.col("kind").isNull()).count()
        if pending == 0:
            break
        nxt = state.select(
            F.col("node").alias("_n"), F.col("anc").alias("_anc"), F.col("dist").alias("_dist"), F.col("kind").alias("_kind")
        )
        todo = state.filter(F.col("kind").isNull())
        done = state.filter(F.col("kind").isNotNull())
        jumped = todo.join(nxt, todo["anc"] == nxt["_n"], "left").select(
            "node",
            F.col("_anc").alias("anc"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_kind").alias("kind"),
        )
        state = done.unionByName(jumped).checkpoint()
    return state.select(
        "node",
        F.when(F.col("kind").isNotNull(), F.col("anc")).alias("start"),
        F.col("kind").alias("start_kind"),
        F.when(F.col("kind").isNotNull(), F.col("dist")).alias("distance"),
    )
