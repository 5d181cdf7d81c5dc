"""Ranks of nodes by the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# Steps worked out between two looks at how much still changes.
STEPS_PER_ROUND = 4


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 5e-4) -> DataFrame:
    """``node, links_in, score`` for every row of ``nodes`` (``node``), given ``links`` (``source, target``).

    Both inputs hold distinct rows without nulls, and every end of a link is a node. A node passes the share
    ``damping`` of its score to the nodes it links to, in equal parts, or to all nodes if it links to
    none. What is left is dealt out evenly. Scores sum to 1.

    The score of nodes without links goes to all alike, so it changes only the total: weights
    ``w = 1 + damping * (sum of w / links over the nodes that link here)`` divided by their sum are the
    scores. Weights grow step by step towards the solution. Once no weight grows by more than ``e`` in a
    step, each lies within ``e / (1 - e)`` of its solution, which is when the steps end.
    """
    checkpoint_root(nodes.sparkSession)
    degree = links.groupBy("source").agg((damping / F.count(F.lit(1))).alias("share"))
    shares = links.join(degree, "source").checkpoint()
    # Nodes that nothing links to keep the weight 1 and never change, so only the others are carried on.
    state = shares.groupBy("target").agg(F.count(F.lit(1)).alias("links_in"), (1 + F.sum("share")).alias("weight"), F.sum("share").alias("growth"))
    linked = state = state.checkpoint()
    while (state.agg(F.max("growth")).first()[0] or 0) > precision / (1 + precision):
        for _ in range(STEPS_PER_ROUND):
            before = state.select(F.col("target").alias("source"), "weight", "growth")
            passed = shares.join(before, "source", "left").groupBy("target")
            state = passed.agg(
                (1 + F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight"),
                F.sum(F.col("share") * F.coalesce("growth", F.lit(0.0))).alias("growth"),
            )
        state = state.checkpoint()
    total = nodes.count() + (state.agg(F.sum(F.col("weight") - 1)).first()[0] or 0)
    weights = linked.select("target", "links_in").join(state.select("target", "weight"), "target").withColumnRenamed("target", "node")
    return nodes.join(weights, "node", "left").select(
        "node", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"), (F.coalesce("weight", F.lit(1.0)) / F.lit(float(total or 1))).alias("score")
    )
