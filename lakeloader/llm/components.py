"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long); a component is named by its smallest node.

    Each round takes the smallest name among a node's neighbours, then follows
    names to the names of the nodes they denote, which halves long chains. Rounds
    read stored tables, so hot nodes are split between tasks. NULL ends are ignored.
    """
    links = links.where("a is not null and b is not null")
    both = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", F.col("a"))).union(links.select("b", F.col("b")))
    edges = stored(both.toDF("a", "b").distinct(), "component-edges")
    names = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "component-names")
    before, now = None, _digest(names)
    while now != before:
        near = edges.join(names, edges["b"] == names["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))
        near = stored(near, "component-names")
        of = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        names = stored(near.join(of, "component").select("node", F.col("further").alias("component")), "component-names")
        before, now = now, _digest(names)
    return names


def _digest(names: DataFrame) -> int | None:
    return names.agg(F.expr("bit_xor(xxhash64(node, component))")).first()[0]
