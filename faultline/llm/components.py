"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns a and b, long) can reach: node, component.

    Every round links each node's larger neighbours, then its smaller ones, to the least node around it, which turns
    every component into a star after a number of rounds that grows with the logarithm of its size. The least
    neighbour is found by aggregation before the shuffle, so a node with very many links burdens no single task.
    Loops and repeated links change nothing; links with a null end are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = stored(pairs.where("a is not null and b is not null and a <> b").distinct())
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        outer = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        near = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(near, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(inner.union(near).distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
