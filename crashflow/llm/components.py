"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.llm.storage import stored


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the lowest of the node and its neighbours.

    The minima are stored before the join, so that Spark can split the
    edges of a node with very many neighbours.
    """
    lowest = edges.groupBy("node").agg(F.min("other").alias("m"))
    return edges.join(stored(lowest.select("node", F.least("node", "m").alias("lowest")), "lowest"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each
    step only takes minima per node and joins them back, so a node with
    very many neighbours is never gathered in one place.  Nodes without a
    link do not occur in the result.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        small = _with_lowest(large.distinct())
        moved = small.where("other <> lowest").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        kept = small.select("node", F.col("lowest").alias("other"))
        edges = stored(moved.union(kept).distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
