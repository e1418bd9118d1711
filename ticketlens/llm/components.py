"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked


def _star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Points what a node is linked to, and the node itself, at the smallest of them."""
    joined = links.join(smallest, "a").select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))))
    return joined.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and the smallest node reachable from it as `component`, for every linked node.

    `links` has two columns of longs; direction, repeats and links of a node to itself don't matter.
    Stars alternate: first every node passes its smallest neighbour to the larger ones, then to the
    smaller ones, which needs a logarithmic number of steps. No neighbourhood is ever gathered: the
    smallest neighbour is an aggregate and is joined back. Each step is stored in the shared folder.
    """
    a, b = links.columns
    links = parked(links.selectExpr(f"greatest({a}, {b}) a", f"least({a}, {b}) b").where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        large = both.join(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m")), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = parked(_star(large, large.groupBy("a").agg(F.min("b").alias("m"))), "links")
