"""Groups of neighbouring census blocks that are dearer or cheaper than chance would explain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.operators.spatial import edges_of
from zonal.session import materialize

#: Random draws behind each chance; its standard error is at most 0.0025.
DRAWS = 40_000
_DRAWN_TOGETHER = 500


def block_neighbours(blocks: DataFrame) -> DataFrame:
    """Pairs (``block``, ``neighbour``) of blocks that have an edge in common, each in both orders."""
    ends = lambda e: (F.struct(e["x1"].alias("x"), e["y1"].alias("y")), F.struct(e["x2"].alias("x"), e["y2"].alias("y")))
    edge = lambda e: F.struct(F.least(*ends(e)).alias("a"), F.greatest(*ends(e)).alias("b"))
    borders = materialize(blocks.select(F.col("code_iris").alias("block"), F.explode(F.transform(edges_of(F.col("geometry")), edge)).alias("edge")))
    return borders.join(borders.withColumnRenamed("block", "neighbour"), "edge").where("block <> neighbour").select("block", "neighbour").distinct()


def _chances(groups: DataFrame, prices: list[float]) -> DataFrame:
    """How often as many blocks as the group has, drawn at random, are at least as dear (``high``) or as cheap (``low``) on average."""
    known = groups.select("code_iris", "size", "mean").toPandas()  # one row for each block of the city
    sizes = np.unique(known["size"])

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for seed in (s for b in batches for s in b["id"]):
            order = np.random.default_rng(seed).permuted(np.tile(np.array(prices), (_DRAWN_TOGETHER, 1)), axis=1)
            means = np.cumsum(order[:, :sizes[-1]], axis=1) / np.arange(1, sizes[-1] + 1)
            for size in sizes:
                drawn, own = np.sort(means[:, size - 1]), known[known["size"] == size]
                slack = 1e-9 * own["mean"].abs().to_numpy()  # equal means may differ by rounding
                high = len(drawn) - np.searchsorted(drawn, own["mean"].to_numpy() - slack, side="left")
                low = np.searchsorted(drawn, own["mean"].to_numpy() + slack, side="right")
                yield pd.DataFrame({"code_iris": own["code_iris"], "high": high, "low": low})

    spark = groups.sparkSession
    batches = spark.range(0, DRAWS // _DRAWN_TOGETHER, numPartitions=16)
    return batches.mapInPandas(draw, "code_iris string, high long, low long").groupBy("code_iris").agg(
        (F.sum("high") / DRAWS).alias("p_haut"), (F.sum("low") / DRAWS).alias("p_bas"))


def block_price_hotspots(gold_blocks: DataFrame, blocks: DataFrame, level: float = 0.025) -> DataFrame:
    """Mean price of every priced block and its priced neighbours, and how likely chance alone gives one as high or as low.

    A permutation test: the group is compared with as many priced blocks drawn at random, none twice.
    """
    priced = materialize(gold_blocks.where("prix_m2_median is not null").select("code_iris", F.col("prix_m2_median").alias("price")))
    near = block_neighbours(blocks).join(priced.withColumnRenamed("code_iris", "neighbour"), "neighbour").groupBy(
        F.col("block").alias("code_iris")).agg(F.count("*").alias("n"), F.sum("price").alias("around"))
    n = F.coalesce("n", F.lit(0))
    groups = materialize(priced.join(near, "code_iris", "left").select(
        "code_iris", n.alias("nb_voisins"), (n + 1).alias("size"), ((F.col("price") + F.coalesce("around", F.lit(0.0))) / (n + 1)).alias("mean")))
    prices = [r["price"] for r in priced.orderBy("code_iris").collect()]
    chances = _chances(groups, prices) if prices else priced.select("code_iris", F.lit(1.0).alias("p_haut"), F.lit(1.0).alias("p_bas"))
    kind = F.when(F.col("p_haut") <= level, "chaud").when(F.col("p_bas") <= level, "froid").otherwise("neutre")
    return groups.join(chances, "code_iris").select(
        "code_iris", "nb_voisins", F.col("mean").alias("prix_m2_groupe"), "p_haut", "p_bas", kind.alias("classe"))
