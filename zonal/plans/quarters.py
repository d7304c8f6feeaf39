"""Restaurant quarters: areas where restaurants and bars lie close together, whatever district they are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.operators.components import connected_groups
from zonal.operators.nearest import cube, near_pairs
from zonal.session import materialize


def _quarters_of_centres(central: DataFrame, metres: float) -> DataFrame:
    """``central`` (``at``, ``id``, ``cell``; all places of a cell in reach of each other) with ``quartier``.

    Cells are linked by one place for each of their small parts first. All places are compared only where quarters
    found in that way still meet, so crowded areas don't pair all of their restaurants.
    """
    cells = materialize(central.groupBy("cell").agg(F.min("id").alias("id")))
    placed = materialize(central.select("at", "cell").join(cells, "cell").select("at.*", "id"))
    scouts = placed.groupBy("id", cube("x", "y", metres / 4)).agg(F.min(F.struct("x", "y")).alias("at")).select("at.*", "id")
    linked = lambda places: near_pairs(places, metres, unlike="id").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    first = materialize(connected_groups(cells, linked(scouts)))
    grouped = materialize(placed.join(first, "id").select("x", "y", F.col("group").alias("id")))
    last = connected_groups(first.select(F.col("group").alias("id")).distinct(), linked(grouped))
    return central.select("at", "cell").join(cells, "cell").join(first, "id").select("at", F.col("group").alias("id")).join(
        last, "id").select("at", F.col("group").alias("quartier"))


def restaurant_quarters(restaurants: DataFrame, metres: float = 100.0, least: int = 5) -> DataFrame:
    """Quarter of every restaurant, named after the smallest record among its central ones, and the quarter's size.

    A restaurant is central if at least ``least`` lie within ``metres``, itself included. Central ones so close together share a
    quarter; any other joins that of the nearest central one in reach, or none. Restaurants at one place are counted
    there first, so a food hall adds one place and not all pairs of its restaurants. Those of one small cell of the city are in reach
    of each other: where a cell holds enough, all are central, and only the others count their neighbours.
    """
    at = F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")).alias("at")
    places = materialize(restaurants.groupBy(at).agg(F.count("*").alias("n"), F.min("record_id").alias("id")).withColumn(
        "cell", cube("at.x", "at.y", 0.57 * metres)))  # the diagonal is shorter than the reach
    crowds = places.groupBy("cell").agg((F.sum("n") >= least).alias("crowded"))
    places = materialize(places.join(crowds, "cell"))
    near = materialize(near_pairs(places.where("not crowded").select("at.*"), metres, places.select("at.*")))
    around = near.join(places.select(F.col("at").alias("b"), "n"), "b").groupBy(F.col("a").alias("at")).agg(F.sum("n").alias("around"))
    central = materialize(places.join(around, "at", "left").where(F.col("crowded") | (F.col("around") >= least)).select("at", "id", "cell"))
    others = near.join(central.select(F.col("at").alias("a")), "a", "left_anti").join(
        central.select(F.col("at").alias("b"), F.col("id").alias("partner")), "b").groupBy(F.col("a").alias("at")).agg(
        F.min(F.struct("distance", "partner", "b"))["b"].alias("b"))
    quarters = materialize(_quarters_of_centres(central, metres))
    joined = others.join(quarters.withColumnRenamed("at", "b"), "b").select("at", "quartier")
    quarters = materialize(quarters.unionByName(joined))
    sizes = places.join(quarters, "at").groupBy("quartier").agg(F.sum("n").alias("nb_restos"))
    return restaurants.select("record_id", "arrondissement", at).join(quarters, "at", "left").join(sizes, "quartier", "left").select(
        "record_id", "arrondissement", "quartier", "nb_restos")
