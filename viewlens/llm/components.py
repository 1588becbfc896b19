"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import saved


def _pull(edges: DataFrame, large: bool) -> DataFrame:
    """Link nodes to the smallest node next to them instead of to each other.

    `edges` has src > dst. The large step moves every larger neighbour of a node, the small
    step the node itself and its smaller neighbours.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = edges.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = edges.join(least, "src")
    if large:
        moved = moved.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.select(F.explode(F.array(F.struct("src", F.col("low").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e")).select("e.*")
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; a component's name is its smallest node.

    Alternates two steps that shorten all paths at once, so the number of rounds grows with
    the logarithm of the longest path. Each round's links are written to the shared folder.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).where("src > dst").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
        if now == state:
            break
        state = now
        edges = saved(_pull(_pull(edges, large=True), large=False), "links")
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
