"""Living conditions set against the number of residents: green area, air pollution, noise and crime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.columns import decimal_comma_number, district_from_code, row_mean
from zonal.plans.silver import CITY_PREFIX, exposure_columns


def residents(population: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """Residents per year and district, summed over the city's census blocks; repeated rows count once."""
    blocks = population.where(F.col("iris").startswith(prefix)).select("iris", "annee", "population").distinct()
    return blocks.groupBy("annee", district_from_code("iris", 4).alias("arrondissement")).agg(
        F.sum("population").alias("population"))


def green_area_per_resident(green: DataFrame, population: DataFrame) -> DataFrame:
    """Green area and trees per resident of each district in the latest population year.

    ``green`` is the district table of green indicators. Unknown parts and districts without residents give NULL.
    """
    latest = population.select(F.max("annee")).scalar()
    people = residents(population).where(F.col("annee") == latest).drop("annee")
    return green.join(people, "arrondissement", "left").select(
        "arrondissement", latest.alias("annee"), "population", "surface_verte_m2", "nb_arbres",
        F.try_divide("surface_verte_m2", "population").alias("surface_verte_par_habitant"),
        F.try_divide("nb_arbres", "population").alias("arbres_par_habitant"),
    )


def no2_exposed_share(exposure: DataFrame, population: DataFrame) -> DataFrame:
    """Residents above the NO2 reference value per year and district, and their share of all residents in percent."""
    districts, _ = exposure_columns(exposure.columns)
    counts = F.array(*[
        F.struct(F.lit(number).alias("arrondissement"), F.col(f"`{c}`").cast("long").alias("personnes"))
        for c, number in districts.items()])
    exposed = exposure.select("annee", F.inline(counts))
    return exposed.join(residents(population), ["annee", "arrondissement"], "left").select(
        "annee", "arrondissement", "personnes", "population",
        (F.try_divide("personnes", "population") * 100).alias("part_pct"))


def _measures(table: DataFrame, values: dict) -> DataFrame:
    """One row per year and named value that is not NULL."""
    pairs = F.array(*[F.struct(F.lit(name).alias("mesure"), v.cast("double").alias("valeur")) for name, v in values.items()])
    return table.select("annee", F.inline(pairs)).where(F.col("valeur").isNotNull())


def nuisance_trends(noise: DataFrame, exposure: DataFrame, crime: DataFrame) -> DataFrame:
    """Yearly noise levels, residents exposed to air pollution and crime rates, each with its change since its first year.

    ``noise`` and ``exposure`` are the wide yearly files, ``crime`` the cleaned rates with one text column per offence.
    """
    lden = row_mean([F.col(f"`{c}`") for c in noise.columns if "lden" in c.lower()])
    ln = row_mean([F.col(f"`{c}`") for c in noise.columns if "ln_" in c.lower()])
    _, totals = exposure_columns(exposure.columns)
    offences = [c for c in crime.columns if c not in ("annee", "departement")]
    rows = _measures(noise.where(lden.isNotNull()), {"lden": lden, "ln": ln}).unionByName(
        _measures(exposure, {pollutant: F.col(f"`{c}`") for pollutant, c in totals.items()}))
    if offences:
        rows = rows.unionByName(_measures(crime, {c: decimal_comma_number(F.col(f"`{c}`")) for c in offences}))
    first = F.min_by("valeur", "annee").over(Window.partitionBy("mesure"))
    return rows.select("mesure", "annee", "valeur", F.round(F.col("valeur") - first, 3).alias("ecart"))
