"""Connected components of a link table, by alternating star contractions.

Each round joins every node to the smallest node it can see (first its larger neighbours, then its
smaller ones), until the links form stars. Rounds grow with the logarithm of the longest chain. No
node's neighbours meet in one task: minima are pre-aggregated, and joins on busy nodes can be split
by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; loops and repeats are ignored. Roots themselves
    are not listed. Needs a checkpoint folder: every round is checkpointed to cut its lineage.
    """
    links = (
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    before = _mark(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select("b", "low")
        links = smaller.union(lowest.select("a", "low")).toDF("a", "b").distinct().checkpoint()
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "root")
