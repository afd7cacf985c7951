"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step.

    The first ties each node's larger neighbours to the smallest node around it, the
    second its smaller neighbours and the node itself. Each takes one window over the
    edges, so nothing is broadcast and the plan stays small, however large the graph.
    """
    lowest = F.least("node", F.min("other").over(Window.partitionBy("node")))
    around = edges.union(edges.select("other", "node")).withColumn("lowest", lowest)
    larger = around.where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    below = larger.withColumn("lowest", lowest)
    moved = below.select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
    return moved.where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of (node, other) edges with the smallest node they reach.

    Returns (node, component) for every node that has an edge to another node.
    Alternates large-star and small-star steps until the edges stop changing;
    the number of steps grows with the logarithm of the graph's size. Each pair of
    steps is written to the shared folder.
    """
    edges = stored(edges.select("node", "other").where("node != other").distinct(), "component_edges")
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_contracted(edges), "component_edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    parents = edges.select("node", F.col("other").alias("component"))
    return parents.union(parents.select("component", "component")).distinct()
