"""Health practitioners within reach of residents, by census block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.geometry import LAMBERT93, geometry_from_geojson, lambert93_to_wgs84
from zonal.operators.nearest import near_pairs
from zonal.operators.overlap import polygon_centroids
from zonal.plans.silver import CITY_PREFIX
from zonal.session import materialize


def placed_blocks(blocks: DataFrame, population: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """City blocks (``code_iris``, ``at``) at the centroid of their polygon, with their ``residents`` in the latest year."""
    shapes = blocks.where(F.col("insee_com").startswith(prefix)).select(
        "code_iris", geometry_from_geojson("geometry", srid=LAMBERT93, expected="Polygon").alias("geometry"))
    lon, lat = lambert93_to_wgs84("x", "y")
    latest = population.where(F.col("annee") == population.select(F.max("annee")).scalar()).dropDuplicates(["iris"])
    return polygon_centroids(shapes, "code_iris").select("code_iris", F.struct(lon.alias("x"), lat.alias("y")).alias("at")).join(
        latest.select(F.col("iris").alias("code_iris"), "population"), "code_iris", "left").select(
        "code_iris", "at", F.coalesce("population", F.lit(0.0)).alias("residents"))


def health_access(practitioners: DataFrame, blocks: DataFrame, population: DataFrame, reach_m: float = 1000.0) -> DataFrame:
    """Practitioners per 1,000 residents for every block and profession, each shared out among the residents in reach.

    Reach falls evenly from 1 at the practitioner's door to 0 at ``reach_m``. A practitioner is divided among blocks by
    residents times reach, so each one counts once over the whole city; those without residents in reach are left out.
    Equal rows are one practitioner.
    """
    homes = materialize(placed_blocks(blocks, population))
    at = F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")).alias("b")
    offers = materialize(practitioners.distinct().where("latitude between -90 and 90 and longitude between -180 and 180").groupBy(
        at, "profession").agg(F.count("*").alias("n")))
    near = near_pairs(homes.select("at.*").distinct(), reach_m, offers.select("b.*").distinct())
    served = materialize(near.join(homes.withColumnRenamed("at", "a"), "a").select(
        "code_iris", "b", "residents", (1 - F.col("distance") / reach_m).alias("reach")))
    demand = served.groupBy("b").agg(F.sum(F.col("residents") * F.col("reach")).alias("demand")).where("demand > 0")
    shared = materialize(offers.join(demand, "b"))
    access = served.join(shared, "b").groupBy("code_iris", "profession").agg(
        F.sum(1000 * F.col("n") * F.col("reach") / F.col("demand")).alias("found"))
    every = homes.select("code_iris").crossJoin(F.broadcast(shared.select("profession").distinct()))  # the few professions
    return every.join(access, ["code_iris", "profession"], "left").select(
        "code_iris", "profession", F.coalesce("found", F.lit(0.0)).alias("pros_pour_1000"))
