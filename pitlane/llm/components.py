"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.text import stored


def _hang_on_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``both_ways`` only the larger neighbours are moved, else only the smaller ones and the node.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "node")
    joined = edges.join(least, F.col("a") == F.col("node"))
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                              F.col("m").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node each linked node can reach. ``links`` has two id columns a and b.

    Large-star and small-star steps take turns until every node hangs on its component's smallest node, which
    takes about log(n) rounds on any shape. Each step is a grouped minimum and an equality join, so a node
    with very many links is never gathered in one place. Every round is written to the shared folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") > F.col("b")).distinct(), "links")
    mark = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, now = None, mark(edges)
    while now != before:
        edges = stored(_hang_on_smallest(_hang_on_smallest(edges, True), False), "links")
        before, now = now, mark(edges)
    hubs = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)
