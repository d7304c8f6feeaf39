"""Stored outputs: silver tables, the published district and block tables, exports and refreshes.

Outputs of a data folder go under ``<checkpoint folder>/zonal/<data key>/`` by
default: ``silver/<table>``, ``gold/...`` and ``serving/<table>``. Every write
replaces the previous output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.geometry import make_point
from zonal.plans import analysis
from zonal.plans.build import SILVER_TABLES, CityBuild
from zonal.session import data_key, work_dir
from zonal.sources.sinks import FolderStore, feature_column, write_csv, write_documents, write_geojson_features, write_parquet

_log = logging.getLogger(__name__)

GOLD_ZONE_INPUTS = (
    "zones", "sales", "rents", "social_housing", "income", "facilities", "restaurants", "monuments",
    "green_spaces", "trees", "health", "transit_stations", "bike_stations", "cycle_lanes",
)


def output_dir(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, "zonal", data_key(data_dir))


# Silver tables stored in one folder per year, rows clustered by district inside
# each file (tight Parquet min/max statistics for pushed filters). The large,
# growing sales table is first range-partitioned on (year, district, sale id):
# each task then writes one or two year folders instead of one file per year,
# and the sale id lets a district-year holding a third of all lines spread over
# many tasks.
SILVER_LAYOUT = {
    "sales": (("annee", "arrondissement"), ("annee", "arrondissement", "id_mutation")),
    "rents": (("annee", "arrondissement"), None),
}


#: Located tables that are stored with a point geometry beside their coordinates.
POINT_TABLES = ("transit_stations", "bike_stations", "facilities", "monuments", "restaurants", "health")


def store_silver(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None, build: CityBuild | None = None
) -> DataFrame:
    """Write one silver table (replacing it) and return the stored table, columns in their usual order."""
    table = (build or CityBuild(spark, data_dir)).silver(name)
    return write_silver(table, name, output_dir(spark, data_dir, out_dir))


def write_silver(table: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``table`` as the silver table ``name`` under ``root`` and return it as stored."""
    path = f"{root}/silver/{name}"
    if name in POINT_TABLES:
        table = table.withColumn("geometry", make_point("longitude", "latitude"))
    layout = SILVER_LAYOUT.get(name)
    if layout:
        cluster, ranges = layout
        laid_out = table.repartitionByRange(*ranges) if ranges else table
        write_parquet(laid_out.sortWithinPartitions(*cluster), path, partition_by=cluster[:1])
    else:
        write_parquet(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


SPATIAL_SILVER = ("green_spaces", "transit_stations", "facilities", "monuments", "restaurants", "health",
                  "cycle_lanes")


def store_all_silver(
    spark: SparkSession, data_dir: str, names=SILVER_TABLES, out_dir: str | None = None, parallel: int = 8,
    build: CityBuild | None = None,
) -> str:
    """Write the given silver tables; returns the silver folder.

    The tables are independent, so their jobs are submitted from a few threads
    at once and the scheduler overlaps them; the shared zone grid is built
    first, once.
    """
    build = build or CityBuild(spark, data_dir)
    if any(n in SPATIAL_SILVER for n in names):
        grid = build.district_grid  # built once, before the threads share it
        del grid
    for n in names:
        build.silver(n)  # plans are made in this thread; only the writes run in parallel
    _run_together([lambda n=n: store_silver(spark, data_dir, n, out_dir, build) for n in names], parallel)
    return f"{output_dir(spark, data_dir, out_dir)}/silver"


def serving_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> FolderStore:
    return FolderStore(f"{output_dir(spark, data_dir, out_dir)}/serving")


def stored_build(spark: SparkSession, data_dir: str, names, out_dir: str | None = None) -> CityBuild:
    """Write the given silver tables from the raw ones, once, and return a build that starts from them."""
    fresh = CityBuild(spark, data_dir)
    return CityBuild(spark, data_dir, store_all_silver(spark, data_dir, names, out_dir, build=fresh), like=fresh)


def publish_gold_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, build: CityBuild | None = None
) -> DataFrame:
    """Silver first, then the scored district table from the stored silver, then its published forms.

    Writes the table with geometry as GeoJSON features, without geometry as
    Parquet and as CSV with a header, and loads it and the district polygons
    into the serving store. Returns the stored table.
    """
    root = output_dir(spark, data_dir, out_dir)
    build = build or stored_build(spark, data_dir, GOLD_ZONE_INPUTS, out_dir)
    gold = build.gold_zones
    with_geometry = build.zones_with_geometry()
    store = serving_store(spark, data_dir, out_dir)
    # independent writes of a stored 20-row table, one file each, submitted together
    _run_together([
        lambda: write_geojson_features(with_geometry.coalesce(1), f"{root}/gold/zones_geojson"),
        lambda: write_parquet(gold.coalesce(1), f"{root}/gold/zones"),
        lambda: write_csv(gold.coalesce(1), f"{root}/gold/zones_csv"),
        lambda: store.replace("gold_arrondissements", gold.coalesce(1)),
        lambda: store.replace("arrondissements", build.zones.coalesce(1)),
    ])
    return spark.read.parquet(f"{root}/gold/zones").orderBy("arrondissement")


def _run_together(tasks, parallel: int = 8) -> None:
    """Run independent Spark writes from a few threads so that the scheduler overlaps them."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def publish_gold_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, build: CityBuild | None = None
) -> DataFrame:
    """Per-block price table, loaded with block polygons into the serving store; returns it without geometry.

    Logs how many blocks have sales.
    """
    root = output_dir(spark, data_dir, out_dir)
    build = build or CityBuild(spark, data_dir)
    write_parquet(build.gold_blocks, f"{root}/gold/blocks")
    stored = spark.read.parquet(f"{root}/gold/blocks")
    served = stored.join(build.blocks.select("code_iris", "geometry"), "code_iris", "left")
    counts = {}
    _run_together([
        lambda: serving_store(spark, data_dir, out_dir).replace("gold_iris", served),
        lambda: counts.update(blocks_with_sales(stored).first().asDict()),
    ])
    _log.info("block table: %d of %d blocks have sales", counts["nb_blocks_with_sales"], counts["nb_blocks"])
    return stored


def blocks_with_sales(gold_blocks: DataFrame) -> DataFrame:
    """Blocks loaded and blocks that have sales, reported after a block build."""
    return gold_blocks.agg(
        F.count(F.lit(1)).alias("nb_blocks"), F.count("prix_m2_median").alias("nb_blocks_with_sales")
    )


def zone_geojson_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON Feature per district with every indicator; also written one feature per line."""
    build = CityBuild(spark, data_dir)
    with_geometry = build.zones_with_geometry()
    features = with_geometry.select("arrondissement", feature_column(with_geometry).alias("feature"))
    path = f"{output_dir(spark, data_dir, out_dir)}/export/zones_features"
    features.select(F.col("feature").alias("value")).write.mode("overwrite").text(path)
    return features


def _manifest(spark: SparkSession, entries: list[tuple[str, str, str]]) -> DataFrame:
    """Row count of every written table as one union of small aggregates."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("nb_rows")).select(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"), F.lit(path).alias("path"), "nb_rows"
        )
        for step, table, path in entries
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SERVED_SILVER = {"sales": "dvf", "rents": "loyers", "social_housing": "logements_sociaux", "income": "revenus_iris"}


def serving_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, build: CityBuild | None = None
) -> DataFrame:
    """Replace the serving store's tables with the current build; returns each table's row count."""
    store = serving_store(spark, data_dir, out_dir)
    build = build or stored_build(spark, data_dir, (*GOLD_ZONE_INPUTS, "blocks"), out_dir)
    publish_gold_zones(spark, data_dir, out_dir, build)
    publish_gold_blocks(spark, data_dir, out_dir, build)
    entries = [
        ("serving", "gold_arrondissements", store.table_path("gold_arrondissements")),
        ("serving", "arrondissements", store.table_path("arrondissements")),
        ("serving", "gold_iris", store.table_path("gold_iris")),
    ]
    store.replace("iris", build.blocks)
    entries.append(("serving", "iris", store.table_path("iris")))
    for name, table in SERVED_SILVER.items():
        store.replace(table, build.silver(name))
        entries.append(("serving", table, store.table_path(table)))
    return _manifest(spark, entries)


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild everything from the raw tables: silver, gold districts and blocks, scores and exports.

    Returns one row per written table with its row count.
    """
    root = output_dir(spark, data_dir, out_dir)
    build = stored_build(spark, data_dir, SILVER_TABLES, out_dir)
    entries = [("silver", n, f"{root}/silver/{n}") for n in SILVER_TABLES]
    served = serving_export(spark, data_dir, out_dir, build)
    entries += [("gold", "zones", f"{root}/gold/zones"), ("gold", "blocks", f"{root}/gold/blocks")]
    profiles = analysis.zone_profiles(build.gold_zones)
    write_documents(profiles, f"{root}/export/zone_profiles", "arrondissement")
    write_parquet(profiles, f"{root}/export/zone_profiles_parquet")
    entries.append(("export", "zone_profiles", f"{root}/export/zone_profiles_parquet"))
    return _manifest(spark, entries).unionByName(served)
