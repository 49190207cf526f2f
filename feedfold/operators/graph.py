"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star steps: first every node hands its larger neighbours to the smallest node it
knows, then its smaller ones.  Distances to the smallest node shrink by a factor each time, so
even a long chain settles in a few dozen rounds at most.  Each step is a grouped minimum and a
join; ``checkpoint()`` in the session's checkpoint folder cuts the lineage after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component, which names it.

    ``edges`` has (src, dst) and is treated as undirected; repeats and loops change nothing.
    """
    pairs = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
             .distinct().checkpoint())
    before = None
    while True:
        both = pairs.union(pairs.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (both.join(smallest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
                  .distinct())
        smallest = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        pairs = (smaller.where("node != component")
                 .union(smallest.select("node", "least")).distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before:
            return pairs
        before = now


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest initial label reachable from each node.

    ``nodes`` has (node, label) with label null for nodes that only connect others;
    ``edges`` has (src, dst) and is treated as undirected.
    """
    placed = (nodes.select("node", "label").join(connected_components(edges), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # The smallest node of a component is missing from the (node, component) pairs: it names itself.
    least = placed.groupBy("component").agg(F.min("label").alias("least"))
    return placed.join(least, "component").select("node", F.col("least").alias("label"))
