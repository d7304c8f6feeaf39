"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest of u and all of its partners v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Each round hangs every node's larger partners, then its smaller ones, under the
    smallest node that it knows, until only stars are left; the number of rounds
    grows with the logarithm of the longest chain. Rounds are stored, and only
    per-node minima are aggregated, so a node with very many links is no burden.
    Links of a node to itself and repeated links are allowed; links with a null end are ignored.
    """
    edges = stored(links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = _nearest(large)
        small = down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            down.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(small, "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
