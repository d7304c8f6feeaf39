"""Silver to gold: per-district and per-block indicators and the 0-100 scores.

Each aggregate reduces a fact table to one row per zone before any join, so the
joins that assemble the district table move only a few rows per source. Zone
keys that are NULL are dropped, and district numbers outside the zone list fall
away in the left joins onto the districts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.rounding import round_half_even
from zonal.operators.median import grouped_medians
from zonal.operators.scoring import add_scores as add_weighted_scores
from zonal.operators.spatial import ZoneGrid
from zonal.session import materialize

ZONE = "arrondissement"
CHANGE_YEARS = (2021, 2024)
PRESSURE_AREA_M2 = 40.0

FACILITY_DOMAINS = {
    "nb_commerces": "Commerces",
    "nb_sante": "Santé et action sociale",
    "nb_scolaire": "Enseignement",
}

# Score weights, summed in this order.
ATTRACTIVENESS_WEIGHTS = [
    ("nb_commerces", 0.25), ("nb_restos_bars", 0.20), ("nb_scolaire", 0.25), ("nb_sante", 0.20), ("nb_monuments", 0.10),
]
GREEN_LIVING_WEIGHTS = [("surface_verte_m2", 0.40), ("nb_arbres", 0.30), ("nb_pros_sante", 0.30)]
MOBILITY_WEIGHTS = [("nb_stations_transport", 0.40), ("capacite_velib", 0.30), ("nb_troncons_velo", 0.30)]
TRANQUILLITY_WEIGHTS = [("taux_pauvrete", 0.50), ("revenu_median", 0.50)]
TRANQUILLITY_INVERTED = ("taux_pauvrete",)


def grouped_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column | str],
    aggs: Sequence[Column] = (),
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per group with ordinary aggregates and exact medians side by side.

    With ``drop_null_keys`` rows whose key is NULL are left out; otherwise NULL
    forms a group of its own, as in SQL.
    """
    kept = df
    if drop_null_keys:
        for k in keys:
            kept = kept.where(F.col(k).isNotNull())
    return grouped_medians(kept, keys, medians, aggs)


def gold_prices(sales: DataFrame, years: tuple[int, int] = CHANGE_YEARS) -> DataFrame:
    """Median price per m², sale lines, median area and the change of the median price between two years."""
    a, b = years
    p = F.col("prix_m2")
    g = grouped_with_medians(
        sales,
        [ZONE],
        {
            "_prix": p,
            "_surface": F.col("surface_reelle_bati"),
            "_from": F.when(F.col("annee") == a, p),
            "_to": F.when(F.col("annee") == b, p),
        },
        [F.count(F.lit(1)).alias("nb_transactions")],
    )
    change = F.try_divide(F.col("_to") - F.col("_from"), F.col("_from")) * F.lit(100.0)
    return g.select(
        ZONE,
        round_half_even("_prix", 1).alias("prix_m2_median"),
        "nb_transactions",
        round_half_even("_surface", 1).alias("surface_median"),
        round_half_even(change, 1).alias(f"evol_prix_{a}_{b}_pct"),
    )


def gold_rents(rents: DataFrame) -> DataFrame:
    """Median reference and maximum rents over the table's latest year (one year for all districts)."""
    latest = rents.select(F.max("annee")).scalar()
    g = grouped_with_medians(rents.where(F.col("annee") == latest), [ZONE],
                             {"_ref": F.col("loyer_ref"), "_max": F.col("loyer_max")})
    return g.select(ZONE, round_half_even("_ref", 2).alias("loyer_ref_median"),
                    round_half_even("_max", 2).alias("loyer_max_median"))


def gold_social_housing(social: DataFrame) -> DataFrame:
    """Financed dwellings and programme count per district value."""
    return (
        social.where(F.col(ZONE).isNotNull())
        .groupBy(ZONE)
        .agg(
            F.coalesce(F.sum("nb_logements"), F.lit(0)).cast("long").alias("nb_logements_sociaux"),
            F.count("id_livraison").alias("nb_programmes"),
        )
    )


def gold_income(income: DataFrame) -> DataFrame:
    """Unweighted medians over blocks of median income, poverty rate and Gini index."""
    g = grouped_with_medians(income, [ZONE], {
        "_rev": F.col("revenu_median"), "_pauv": F.col("taux_pauvrete"), "_gini": F.col("indice_gini"),
    })
    return g.select(
        ZONE,
        round_half_even("_rev", 1).alias("revenu_median"),
        round_half_even("_pauv", 1).alias("taux_pauvrete"),
        round_half_even("_gini", 1).alias("indice_gini"),
    )


def gold_housing_pressure(zones: DataFrame, prices: DataFrame, income: DataFrame) -> DataFrame:
    """Price of 40 m² at the median price over the median yearly income, before any zero-fill."""
    j = (
        zones.select(ZONE)
        .join(prices.select(ZONE, "prix_m2_median"), ZONE, "left")
        .join(income.select(ZONE, "revenu_median"), ZONE, "left")
    )
    idx = F.try_divide(F.col("prix_m2_median") * F.lit(PRESSURE_AREA_M2), F.col("revenu_median"))
    return j.select(ZONE, round_half_even(F.when(F.col("revenu_median") != 0, idx), 2).alias("indice_pression_immo"))


def _count_by_zone(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col(ZONE).isNotNull()).groupBy(ZONE).agg(F.count(F.lit(1)).alias(name))


def gold_amenities(zones: DataFrame, facilities: DataFrame, restaurants: DataFrame, monuments: DataFrame) -> DataFrame:
    """Shops, health and social, schools (one pass over facilities), restaurants and monuments.

    A count is NULL when the district has no row of that kind.
    """
    fac = facilities.where(F.col(ZONE).isNotNull()).groupBy(ZONE).agg(
        *[F.count_if(F.col("domaine") == v).alias(k) for k, v in FACILITY_DOMAINS.items()]
    )
    fac = fac.select(ZONE, *[F.when(F.col(k) > 0, F.col(k)).alias(k) for k in FACILITY_DOMAINS])
    return (
        zones.select(ZONE)
        .join(fac, ZONE, "left")
        .join(_count_by_zone(restaurants, "nb_restos_bars"), ZONE, "left")
        .join(_count_by_zone(monuments, "nb_monuments"), ZONE, "left")
        .select(ZONE, "nb_commerces", "nb_sante", "nb_scolaire", "nb_restos_bars", "nb_monuments")
    )


def gold_green(zones: DataFrame, green: DataFrame, trees: DataFrame, health: DataFrame) -> DataFrame:
    """Named green spaces, green area (whole area in every district touched), trees and practitioners."""
    parks = green.where(F.col(ZONE).isNotNull()).groupBy(ZONE).agg(
        F.count("nom").alias("nb_espaces_verts"),
        F.coalesce(F.sum("surface_m2"), F.lit(0.0)).alias("surface_verte_m2"),
    )
    return (
        zones.select(ZONE)
        .join(parks, ZONE, "left")
        .join(_count_by_zone(trees, "nb_arbres"), ZONE, "left")
        .join(_count_by_zone(health, "nb_pros_sante"), ZONE, "left")
        .select(ZONE, "nb_espaces_verts", "surface_verte_m2", "nb_arbres", "nb_pros_sante")
    )


def gold_mobility(
    zones: DataFrame, grid: ZoneGrid, transit: DataFrame, bikes: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Transit stations, bike-share stations and capacity located by position, cycle-lane segments."""
    located = grid.locate_points(bikes, "longitude", "latitude", ZONE, how="inner")
    bike = located.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("nb_stations_velib"),
        F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("capacite_velib"),
    )
    return (
        zones.select(ZONE)
        .join(_count_by_zone(transit, "nb_stations_transport"), ZONE, "left")
        .join(bike, ZONE, "left")
        .join(_count_by_zone(lanes, "nb_troncons_velo"), ZONE, "left")
        .select(ZONE, "nb_stations_transport", "nb_stations_velib", "capacite_velib", "nb_troncons_velo")
    )


GOLD_ZONE_COLUMNS = [
    "arrondissement", "nom_arrondissement", "surface_m2", "surface_km2", "prix_m2_median", "nb_transactions",
    "surface_median", "evol_prix_2021_2024_pct", "loyer_ref_median", "loyer_max_median", "nb_logements_sociaux",
    "nb_programmes", "revenu_median", "taux_pauvrete", "indice_gini", "indice_pression_immo", "nb_commerces",
    "nb_sante", "nb_scolaire", "nb_restos_bars", "nb_monuments", "nb_espaces_verts", "surface_verte_m2",
    "nb_arbres", "nb_pros_sante", "nb_stations_transport", "nb_stations_velib", "capacite_velib",
    "nb_troncons_velo", "score_iau", "score_iqv", "score_imm", "score_ist",
]


def assemble_zones(zones: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """District list with every indicator table left-joined on the district and gaps zero-filled.

    Joins follow the order of ``parts``; every part has at most one row per
    district. Area in km² is added after the fill.
    """
    j = zones.select(ZONE, "nom_arrondissement", "surface_m2")
    for p in parts:
        j = j.join(p, ZONE, "left")
    numeric = [f.name for f in j.schema.fields if f.dataType.typeName() in ("long", "integer", "double")]
    return j.fillna(0, subset=[c for c in numeric if c != ZONE]).withColumn(
        "surface_km2", F.col("surface_m2") / F.lit(1_000_000.0)
    )


SCORES = {
    "score_iau": (ATTRACTIVENESS_WEIGHTS, ()),
    "score_iqv": (GREEN_LIVING_WEIGHTS, ()),
    "score_imm": (MOBILITY_WEIGHTS, ()),
    "score_ist": (TRANQUILLITY_WEIGHTS, TRANQUILLITY_INVERTED),
}


def add_scores(filled: DataFrame) -> DataFrame:
    """Add the four 0-100 scores to a zero-filled district table."""
    return add_weighted_scores(filled, SCORES)


def score_table(component: DataFrame, name: str) -> DataFrame:
    """One score from one indicator table, its NULLs replaced by 0 first."""
    weights, inverted = SCORES[name]
    return add_weighted_scores(component.fillna(0), {name: (weights, inverted)}).select(ZONE, name)


def gold_blocks(sales: DataFrame, blocks: DataFrame, grid: ZoneGrid) -> DataFrame:
    """Per census block price statistics of the positioned sales strictly inside it; empty blocks stay NULL."""
    positioned = sales.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "prix_m2", "surface_reelle_bati", "annee", "longitude", "latitude"
    )
    located = grid.locate_points(positioned, "longitude", "latitude", "code_iris", how="inner")
    stats = grouped_with_medians(
        materialize(located),  # several passes read the placed sales
        ["code_iris"],
        {"_med": F.col("prix_m2"), "_surf": F.col("surface_reelle_bati")},
        [
            F.avg("prix_m2").alias("_mean"),
            F.count(F.lit(1)).alias("nb_transactions"),
            F.min("annee").alias("annee_min"),
            F.max("annee").alias("annee_max"),
        ],
    )
    return blocks.select("code_iris", "nom_iris", "insee_com").join(stats, "code_iris", "left").select(
        "code_iris", "nom_iris", "insee_com",
        round_half_even("_med", 1).alias("prix_m2_median"),
        round_half_even("_mean", 1).alias("prix_m2_moyen"),
        "nb_transactions",
        round_half_even("_surf", 1).alias("surface_median"),
        "annee_min", "annee_max",
    )
