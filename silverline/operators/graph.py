"""Connected components of large graphs with DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its least node in O(log n) rounds, however long its chains. Each round
is a grouped ``min`` and a join, so a node of huge degree is one aggregate row,
not one task holding all its edges. Rounds are cut from their lineage by
``checkpoint()`` into the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.config import scratch_root


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges).where(F.col("v") <= F.col("u"))
    mins = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    selfs = mins.select("u", F.col("m").alias("v"))
    return linked.unionByName(selfs).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where component is the least node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``u`` and ``v`` (undirected).
    Nodes without edges are their own component. Stops when a round changes no edge.
    """
    spark = nodes.sparkSession
    scratch_root(spark)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        # Both hold every edge once, so an edge counted once is new or gone.
        same = nxt.unionByName(current).groupBy("u", "v").count().where("count = 1").isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # In the final star every non-root node points at its root.
    parent = _undirected(current).groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("component"))
    return nodes.select("node").distinct().join(parent, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def text_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``connected_components`` of nodes that are texts; ``edges`` link nodes of ``nodes``.

    The rounds pass 64-bit numbers in place of the texts, which are shuffled only to name the
    components at the end. Numbers are taken anew if two texts have the same one.
    """
    number = lambda seed, col: F.xxhash64(F.lit(seed), F.col(col))
    for seed in range(100):
        known = nodes.select(number(seed, "node").alias("node"), F.xxhash64("node", F.lit(seed)).alias("other")).distinct()
        if known.groupBy("node").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("no distinct numbers for the nodes")
    found = connected_components(known, edges.select(number(seed, "u").alias("u"), number(seed, "v").alias("v")))
    named = nodes.select("node").distinct().withColumn("_number", number(seed, "node")).join(
        found.withColumnRenamed("node", "_number"), "_number").select("node", F.col("component").alias("_group"))
    least = named.groupBy("_group").agg(F.min("node").alias("component"))
    return named.join(least, "_group").select("node", "component")
