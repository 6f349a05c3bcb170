"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b``.  Only nodes with an edge to another
    are listed, roots included.  Each round links the larger neighbours of a
    node, and then the smaller ones, to the smallest of them, until every edge
    leads to a root; that takes few rounds, as paths shorten by half or more.  The
    smallest neighbours are stored, so that Spark splits the joins at large nodes.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "components"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "components")
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(links, "components")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "components")
        links = (links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct())
        links = stored(links, "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
