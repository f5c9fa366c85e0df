"""Connected components of a link table, without holding links or components on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, component``.

    ``links`` has two long columns; order, repetition and self-links don't
    matter, and rows with a null are ignored. Nodes without links to others are
    absent from the result.

    Links are rewired towards smaller nodes, first to every larger neighbour and
    then within each node's smaller neighbours, until every component is a star
    around its smallest node. A node's neighbours are never gathered in one
    place: each step is a minimum per node and a join. Every round is stored, so
    plans stay short and lost executors cost one round at most.
    """
    a, b = links.columns
    pairs = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter(f"{a} is not null and {b} is not null").filter("u > v").distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = (larger.join(lowest, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                   .union(lowest))
        pairs = stored(smaller.distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = now
