"""Connected components of links, by joins that bring every node to the smallest one it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.working import discard, saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node.

    ``links`` has two columns of longs. Every round ties each node's larger
    neighbours, then its smaller ones, to the smallest; it ends when only
    links to the smallest nodes remain. Hubs are reduced to their smallest
    neighbour before their links are joined with it.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct(), "links")
    mark = None
    while True:
        new_mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new_mark == mark:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        mark = new_mark
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("m").alias("other"))
        low = larger.groupBy("node").agg(F.min("other").alias("m"))
        smaller = larger.join(low, "node").select(F.col("other").alias("high"), F.col("m").alias("low")).union(low)
        before, edges = edges, saved(smaller.filter("high != low").distinct(), "links")
        discard(before)
