"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each linked node that isn't a root.

    ``links`` has whole numbers ``a`` and ``b``. Each round replaces a node's links
    by links to the smallest of its neighbours, first for larger, then for smaller
    neighbours, until only stars around the roots are left. That takes few
    rounds even for long chains. No task gathers the neighbours of a node.
    """
    edges = stored(_down(links.select("a", "b")), "links")
    state = None
    while state != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(_down(edges.join(least, "a").select("b", "m").toDF("a", "b").unionByName(least.toDF("a", "b"))), "links")
    return edges.toDF("node", "root")


def _down(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
