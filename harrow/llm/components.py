"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round first points the larger neighbours of a node, and then its smaller ones, to
    the smallest of them (the large-star and small-star steps), until each node points
    straight to its component's smallest. Rounds grow with the logarithm of the longest
    path. NULL ends and links of a node to itself count for nothing.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(pair(a, b).alias("e")).select("e.hi", "e.lo").distinct()
    edges, before = stored(edges, "links"), None
    while (now := edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").where("v != m").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(lowest.toDF("hi", "lo").union(smaller).distinct(), "links")
    return edges.toDF("node", "component").union(edges.select("lo", "lo").distinct())
