"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.text import Scratch, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, root.

    `links` has two columns of comparable nodes; direction, order and repeats don't matter.
    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    it knows, until nothing moves. Rounds grow with the logarithm of the longest path, and no
    task needs all neighbours of a node at once.
    """
    scratch = Scratch(links.sparkSession)
    edges = scratch.stored(links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        hung = scratch.stored(small.select("a", F.col("m").alias("b")).union(small.select("b", "m")).where("a <> b").distinct())
        # All nodes hang under roots, each under one, when no node is both a child and a parent.
        moved = hung.join(hung.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        if moved.isEmpty():
            found = hung.groupBy("a").agg(F.min("b").alias("b")).union(hung.select("b", "b").distinct()).toDF("node", "root")
            found = stored(found, "components")
            scratch.clear()
            return found
        edges = hung
