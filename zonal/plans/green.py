"""Green area that really lies in each district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.geometry import geometry_from_geojson
from zonal.operators.overlap import polygon_areas, shared_areas
from zonal.operators.spatial import ZoneGrid
from zonal.session import materialize

#: Shares are rounded to this many decimals, so that a park inside one district counts there in full.
SHARE_DECIMALS = 12


def green_area_inside(spaces: DataFrame, zones: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Green area per district, each space divided by how much of its polygon lies in which district.

    ``spaces`` are the raw records of the layer. Those without a stated area, without a polygon or with a
    polygon of no area add nothing, and what lies outside all districts is given to none. Spaces that overlap count in full.
    """
    surface = F.from_json("fields", "surface_totale_reelle double")["surface_totale_reelle"]
    shaped = materialize(spaces.select(
        "record_id", surface.alias("surface"), geometry_from_geojson("geometry", expected="Polygon").alias("geometry")
    ).where("surface is not null and geometry.type in ('Polygon', 'MultiPolygon')"))
    pairs = grid.intersecting_pairs(shaped, "record_id", "geometry", "arrondissement")
    shared = shared_areas(shaped, "record_id", zones, "arrondissement", pairs).withColumnRenamed("area", "inside")
    whole = shaped.select("record_id", "surface").join(polygon_areas(shaped, "record_id"), "record_id").where("area > 0")
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(F.col("inside") / F.col("area"), SHARE_DECIMALS)))
    given = shared.join(whole, "record_id").groupBy("arrondissement").agg(F.sum(share * F.col("surface")).alias("given"))
    green = F.coalesce("given", F.lit(0.0))
    return zones.join(given, "arrondissement", "left").select(
        "arrondissement", green.alias("surface_verte_m2"), F.try_divide(green, F.col("surface_m2")).alias("part_verte"))
