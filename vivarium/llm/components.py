"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivarium.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``edges`` (a, b) to (node, component).

    Steps are repeated until all edges of a component point at its smallest node.  They shuffle
    edges only, and their number grows with the logarithm of the path lengths.
    Loops and nulls are ignored; nodes without edges do not appear."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == state or not count:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = count, total
        edges = cut_lineage(_closer(edges))


def _closer(edges: DataFrame) -> DataFrame:
    """One step: point the neighbours of every node at the smallest of them, first the larger neighbours,
    then the smaller ones.  ``edges`` (a, b) have the larger node first, and so has the result.

    A window finds the smallest neighbour where the edges already are, so each half shuffles them once.
    The edges of one node meet in one task, which keeps them on disk if they are many."""
    of_node = Window.partitionBy("a")
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = edges.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
    large = both.withColumn("m", F.least("a", F.min("b").over(of_node))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    small = large.withColumn("m", F.min("b").over(of_node))
    return small.select(F.inline(F.array(pair("a", "m"), pair("b", "m")))).where("a != b").distinct()
