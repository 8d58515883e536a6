"""Connected components of a graph given as a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node that has a link.

    ``links`` has the columns a and b.  Each step points every node's larger neighbours, then
    its smaller ones, at the smallest node among them.  Both steps keep the graph connected
    and its links few, and chains shorten by half, so the number of steps grows with the
    logarithm of the longest chain.  Only a count of changes reaches the driver.  A node with
    very many neighbours is aggregated before the shuffle and joined as a skewed key.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = materialize(edges.filter("high != low").distinct(), "links")
    while True:
        # Large star: larger neighbours, and the node itself, point at the smallest neighbour.
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = materialize(large.distinct(), "links")
        # Small star: smaller neighbours, and the node itself, point at the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        small = large.join(least.filter("n > 1"), "high").filter("low > least")
        small = small.select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = least.select("high", F.col("least").alias("low")).unionByName(small)
        edges = materialize(edges.distinct(), "links")
        # Done when every node points at one root, and no root points further.
        several = edges.groupBy("high").count().filter("count > 1").limit(1)
        further = edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").limit(1)
        if not several.count() and not further.count():
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
