"""Connected components of a large, sparse link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.sources.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): for every linked node the smallest node it can reach.

    links holds undirected links between two columns of one orderable type; links
    to itself and nulls are ignored. Each round hangs every node's larger
    neighbours onto the smallest node around it, then hangs each node's
    neighbours onto its smallest one. Trees get flatter round by round until
    every node hangs on the smallest of its component, in a number of rounds
    that grows with the logarithm of the longest chain. Only minima per node are
    gathered, never neighbour lists, so a node with very many links costs one
    row per task. Every round is written to the shared folder.
    """
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct()
    edges = stored(edges, "component_links")
    state = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("near"))
        around = least.select("node", F.least("node", "near").alias("root"))
        larger = both.where("other > node").join(around, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        smaller = larger.where("hi > lo").distinct()
        root = smaller.groupBy("hi").agg(F.min("lo").alias("root"))
        hung = smaller.join(root, "hi")
        edges = stored(
            hung.select("hi", F.col("root").alias("lo"))
            .union(hung.where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
            .distinct(),
            "component_links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
