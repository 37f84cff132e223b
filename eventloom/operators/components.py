"""Connected components of large graphs with DataFrame joins.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): every
round shrinks the edge set towards stars around each component's smallest
node, and converges in O(log^2 n) rounds.  Each round is a few
aggregations and joins, so hub nodes (a shared device with thousands of
accounts) never gather their neighbourhood in one task; the edge table is
checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.storage import checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    """Both directions of each edge.  Edges are kept oriented (u > v) and
    distinct, so the union has no repeats."""
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    n = _both_ways(edges)
    m = n.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    return (n.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    n = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("_m"))
    linked = n.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(
        m.select("u", F.col("_m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no edge points at a node that has an edge of its own.
    Edges run from the larger node to the smaller, so this means every
    component is one star around its smallest node: the fixed point."""
    heads = edges.select(F.col("u").alias("v")).distinct()
    return edges.join(heads, "v", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: column ``node``; ``edges``: columns ``u``, ``v`` (undirected,
    node values, comparable).  Returns ``node``, ``component``."""
    e = edges.select("u", "v").where(F.col("u") != F.col("v"))
    e = checkpoint(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    for _round in range(max_rounds):
        e = checkpoint(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every non-root node has exactly one edge, to its root.
    parent = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select("node").distinct().join(parent.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
