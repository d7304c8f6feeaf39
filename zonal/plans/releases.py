"""Stored silver sales built from the producer's files: new releases, and builds straight from source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.geometry import LAMBERT93
from zonal.operators.median import median_by
from zonal.plans import silver
from zonal.plans.publish import write_silver
from zonal.session import materialize
from zonal.sources.files import scan_csv, scan_geojson
from zonal.sources.shapefile import scan_shapefile
from zonal.sources.tables import raw_schema


def store_release(raw: DataFrame, path: str, release: str, keep_other_years: bool = True) -> DataFrame:
    """Clean one release of the sales file and store it, replacing the years it has cleaned lines of.

    Other years stay as they are, or go with ``keep_other_years=False``. Column ``livraison`` names the release
    that each stored line came from. Storing a release again changes nothing.
    """
    table = silver.silver_sales(raw).withColumn("livraison", F.lit(release))
    (
        table.repartitionByRange("annee", "arrondissement", "id_mutation")
        .sortWithinPartitions("annee", "arrondissement")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_other_years else "static")
        .partitionBy("annee").parquet(path)
    )
    return raw.sparkSession.read.schema(table.schema).parquet(path)


def update_sales(stored: DataFrame, raw: DataFrame, path: str, release: str) -> DataFrame:
    """Apply a release to the sales ``stored`` at ``path`` and report each year: lines before and now, median price."""
    before = materialize(stored.groupBy("annee").agg(F.count(F.lit(1)).alias("nb_avant")))
    now = store_release(raw, path, release)
    years = now.groupBy("annee").agg(
        F.count(F.lit(1)).alias("nb_apres"), F.bool_or(F.col("livraison") == release).alias("remplacee"))
    medians = median_by(now, ["annee"], {"prix_m2_median": "prix_m2"})
    return years.join(before, "annee", "left").join(medians, "annee", "left").select(
        "annee", F.coalesce("nb_avant", F.lit(0)).alias("nb_avant"), "nb_apres", "prix_m2_median", "remplacee")


def build_from_files(spark: SparkSession, sales_csv: str, districts_geojson: str, blocks_shapefile: str,
                     out_dir: str) -> DataFrame:
    """Build and store the silver sales, district and block tables from source files; report what arrived.

    The report has one row per district: its sale lines and their total value, its census blocks and their extent.
    """
    sales = write_silver(silver.silver_sales(
        scan_csv(spark, sales_csv, multiline=True, schema=raw_schema("mutations"))), "sales", out_dir)
    zones = write_silver(silver.silver_zones(scan_geojson(
        spark, districts_geojson, "c_ar int, c_arinsee string, l_ar string, surface double")), "zones", out_dir)
    blocks = write_silver(silver.silver_blocks(scan_shapefile(spark, blocks_shapefile, LAMBERT93)), "blocks", out_dir)

    sold = sales.groupBy("arrondissement").agg(
        F.count(F.lit(1)).alias("nb_ventes"), F.sum("valeur_fonciere").alias("total_ventes"))
    vertices = F.flatten(F.flatten("geometry.parts"))
    extents = blocks.select(F.substring("code_iris", 4, 2).alias("_no"), vertices["x"].alias("_x"), vertices["y"].alias("_y"))
    mapped = extents.groupBy("_no").agg(
        F.count(F.lit(1)).alias("nb_iris"), F.min(F.array_min("_x")).alias("lon_min"), F.min(F.array_min("_y")).alias("lat_min"),
        F.max(F.array_max("_x")).alias("lon_max"), F.max(F.array_max("_y")).alias("lat_max"))
    two_digits = F.lpad(F.col("arrondissement").cast("string"), 2, "0")
    return zones.join(sold, "arrondissement", "left").join(mapped, two_digits == F.col("_no"), "left").select(
        "arrondissement", "nom_arrondissement", "surface_m2",
        F.coalesce("nb_ventes", F.lit(0)).alias("nb_ventes"), F.coalesce("total_ventes", F.lit(0.0)).alias("total_ventes"),
        F.coalesce("nb_iris", F.lit(0)).alias("nb_iris"), "lon_min", "lat_min", "lon_max", "lat_max")
