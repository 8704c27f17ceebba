"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.storage import written


def _settled(links: DataFrame) -> bool:
    """Whether every larger end has one link only, to a node that is the smaller end of all its own."""
    ends = links.select(F.posexplode(F.array("a", "b")).alias("end", "node"))
    ends = ends.groupBy("node").agg(F.min("end").alias("end"), F.count("*").alias("n"))
    return ends.where("end = 0 AND n > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every end of a link (a, b).

    Alternates two steps until every node has a single link, to the smallest one: each node
    links its larger neighbours to its smallest one, then its smaller neighbours and itself.
    Each step keeps at most one link per link it reads, and the number of steps grows with
    the logarithm of the longest chain.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        edges = written(small, "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
