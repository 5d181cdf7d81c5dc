"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes. The first hangs each node's larger neighbours
    on its smallest one, the second does so with its smaller neighbours. Both keep components
    whole and shrink them towards stars around their smallest node, in few rounds even for long
    chains. Only a count and a checksum reach the driver.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        links = stored(small, "links")
    stars = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    centres = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.unionByName(centres)
