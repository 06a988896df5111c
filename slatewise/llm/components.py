"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.text import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its least node.

    Each round links the neighbours of a node to the least of them, first the larger ones and then
    the smaller ones, until every component is a star.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node != to").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = both.join(least, "node").where("to > node").select(
            F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct()
        lower = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lower, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        links = stored(small.where("node != to").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("to").alias("component")).union(
                links.select("to", "to").distinct())
        state = now
