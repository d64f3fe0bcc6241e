"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours `v` beside the smallest of node and neighbours."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return links.join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node, root.

    `links` has integer columns a and b in any order; self links are ignored.
    Each pass ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, until the links are stars.  No node's links
    are ever gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        near = _with_smallest(larger)
        smaller = (near.select(F.col("v").alias("u"), F.col("low").alias("v"))
                   .union(near.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        edges = stored(smaller, "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
