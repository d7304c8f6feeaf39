"""Map layers as standard GeoJSON documents, one feature collection per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.geometry import geometry_from_geojson
from zonal.plans.publish import GOLD_ZONE_INPUTS, output_dir, stored_build
from zonal.sources.sinks import write_feature_collection

#: Silver tables that are published as layers, beside the district table.
LAYERS = ("zones", "green_spaces", "transit_stations", "bike_stations", "facilities", "monuments", "restaurants",
          "health", "cycle_lanes")


def read_features(spark, path: str) -> DataFrame:
    """Features of a document that :func:`write_feature_collection` wrote: ``properties`` and ``geometry`` as JSON text.

    Every feature has a line of its own, so a large document is read in parallel.
    """
    line = F.regexp_replace("value", "^,", "")
    features = spark.read.text(path).where(line.startswith('{"type":"Feature",')).select(F.parse_json(line).alias("f"))
    return features.select(*[F.to_json(F.variant_get("f", f"$.{part}", "variant")).alias(part)
                             for part in ("properties", "geometry")])


def layer_report(features: DataFrame, name: str) -> DataFrame:
    """One row: number of features, those without geometry, and the extent of all coordinates."""
    shape = F.when(F.col("geometry") != "null", geometry_from_geojson("geometry"))
    vertices = F.flatten(F.flatten(shape["parts"]))
    axis = lambda a: F.transform(vertices, lambda v: v[a])
    boxes = features.select(
        shape.isNull().alias("none"), *[f(axis(a)).alias(f"{a}_{side}") for a in "xy"
                                        for side, f in (("min", F.array_min), ("max", F.array_max))])
    return boxes.agg(
        F.lit(name).alias("couche"), F.count("*").alias("nb_objets"), F.count_if("none").alias("nb_sans_geometrie"),
        F.min("x_min").alias("lon_min"), F.min("y_min").alias("lat_min"),
        F.max("x_max").alias("lon_max"), F.max("y_max").alias("lat_max"))


def map_layers_export(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each map layer as one GeoJSON document that map tools open, and report what the documents hold.

    The documents go to ``export/layers/<table>``, replacing those of the last run.
    """
    build = stored_build(spark, data_dir, GOLD_ZONE_INPUTS, out_dir)
    tables = {"gold_zones": build.zones_with_geometry(), **{f"silver_{n}": build.silver(n) for n in LAYERS}}
    report = None
    for name, table in tables.items():
        path = f"{output_dir(spark, data_dir, out_dir)}/export/layers/{name}"
        write_feature_collection(table, path)
        part = layer_report(read_features(spark, path), name)
        report = part if report is None else report.union(part)
    return report
