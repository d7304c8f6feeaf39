"""Raw rows that the cleaning steps drop: kept with a reason, and counted for each silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.columns import decimal_comma_number, first_int, lat_lon
from zonal.operators.spatial import ZoneGrid
from zonal.plans.build import CityBuild
from zonal.plans.publish import output_dir
from zonal.plans.silver import CITY_PREFIX, point_coordinates, record_fields, sales_steps
from zonal.sources.sinks import write_parquet

#: What a sale line fails at each cleaning step.
SALE_REASONS = {
    "commune_75": "commune outside the city",
    "type_local": "not a flat or house",
    "valeurs": "price or area missing or out of range",
    "prix_m2": "price per m² out of range",
}


def first_failure(conditions: list[tuple[str, Column]]) -> Column:
    """Reason of the first condition that a row fails (NULL counts as failed), NULL if it meets all."""
    return F.coalesce(*[F.when(~F.coalesce(met, F.lit(False)), F.lit(reason)) for reason, met in conditions])


def _in_city(code: Column | str) -> tuple[str, Column]:
    return "commune outside the city", (F.col(code) if isinstance(code, str) else code).startswith(CITY_PREFIX)


def _outside_districts(layer: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Records of a point layer with ``motif`` set where no district contains them."""
    placed = grid.locate_points(point_coordinates(layer), "longitude", "latitude", "arrondissement", how="left")
    reason = F.when(F.col("longitude").isNull() | F.col("latitude").isNull(), "no position").when(
        F.col("arrondissement").isNull(), "position outside the districts")
    return placed.select(*layer.columns, reason.alias("motif"))


def judged_rows(build: CityBuild) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each silver table its raw rows, and the same rows with ``motif``: why they are dropped, NULL if kept."""
    raw = build.raw
    monument = record_fields("Departement_format_numerique string, coordonnees_au_format_WGS84 string")
    bike = record_fields("code_insee_commune string")
    health_lat, health_lon = lat_lon("coordonnees")
    district = ("no district number", first_int("arrondissement").isNotNull())
    conditions = {
        "silver_sales": (raw.mutations, [(SALE_REASONS[step], met) for step, met in sales_steps()]),
        "silver_rents": (raw.rent_refs, [("no reference rent", F.col("loyer_ref").isNotNull())]),
        "silver_social_housing": (raw.social_programs, [("no year", F.col("annee").isNotNull()), district]),
        "silver_income": (raw.income_blocks, [
            _in_city("iris"), ("no median income", decimal_comma_number("dec_med21").isNotNull())]),
        "silver_facilities": (raw.facilities, [
            _in_city("code_commune"), ("no position", F.col("lambert_x").isNotNull() & F.col("lambert_y").isNotNull())]),
        "silver_monuments": (raw.layer("monuments"), [
            ("department outside the city", monument["Departement_format_numerique"] == CITY_PREFIX),
            ("no position", monument["coordonnees_au_format_WGS84"].isNotNull())]),
        "silver_trees": (raw.trees, [district]),
        "silver_health": (raw.practitioners, [
            _in_city("code_insee"), ("no position", F.col("coordonnees").isNotNull()),
            ("position is not two numbers", health_lat.isNotNull() & health_lon.isNotNull())]),
        "silver_bike_stations": (raw.layer("bike_stations"), [_in_city(bike["code_insee_commune"])]),
    }
    judged = {name: (rows, rows.withColumn("motif", first_failure(steps))) for name, (rows, steps) in conditions.items()}
    for name in ("restaurants", "transit_stations"):
        judged[f"silver_{name}"] = raw.layer(name), _outside_districts(raw.layer(name), build.district_grid)
    return judged


def rejected_rows(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every dropped raw row unchanged, with its silver table and reason, and report the losses by table.

    The rows go to ``rejected/<silver table>``, replacing those of the last run, and are counted from there.
    A share is NULL for a source without rows.
    """
    root, reports = output_dir(spark, data_dir, out_dir), []
    for name, (rows, judged) in judged_rows(CityBuild(spark, data_dir)).items():
        path = f"{root}/rejected/{name}"
        rejected = judged.where("motif is not null").withColumn("table_silver", F.lit(name))
        write_parquet(rejected, path)
        lost = spark.read.schema(rejected.schema).parquet(path).select(F.count("*")).scalar()
        reports.append(rows.agg(F.count("*").alias("nb_lues")).select(
            F.lit(name).alias("table_silver"), "nb_lues", (F.col("nb_lues") - lost).alias("nb_gardees"),
            lost.alias("nb_rejetees"), F.try_divide(lost, "nb_lues").alias("part_rejetee")))
    report = reports[0]
    for more in reports[1:]:
        report = report.union(more)
    return report
