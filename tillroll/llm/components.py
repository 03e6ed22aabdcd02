"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _unfinished(links: DataFrame) -> bool:
    """True unless each node has either one smaller neighbour or only larger ones."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    counts = ends.groupBy("a").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1 AND smaller > 0").count() > 0


def component_labels(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a, b``): the smallest node it is connected to.

    Links are rewired towards smaller nodes, by turns from each node to its
    larger and to its smaller neighbours, until each component is a star around
    its smallest node.  This takes a number of rounds that grows with the
    logarithm of the graph; no node's links are ever gathered in one place.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while _unfinished(links):
        # Each node's larger neighbours, then its smaller ones, link to its smallest neighbour or itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
            "links",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
