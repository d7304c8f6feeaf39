"""Bronze to silver: clean each raw source into a typed table.

Every function takes the raw ``DataFrame`` (and the zone grid where records
are located by position) and returns the silver table. Filters come first so
that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonal.functions.columns import (
    column_slug,
    decimal_comma_number,
    district_from_code,
    district_from_commune,
    first_int,
    lat_lon,
    plain_number,
)
from zonal.functions.geometry import (
    LAMBERT93,
    WGS84,
    geometry_from_geojson,
    lambert93_to_wgs84,
    reproject_to_wgs84,
)
from zonal.operators.spatial import ZoneGrid

CITY_PREFIX = "75"
RESIDENTIAL_TYPES = ("Appartement", "Maison")
MAX_AREA_M2 = 1000.0
PRICE_M2_BOUNDS = (500.0, 50000.0)


# --- sales ---------------------------------------------------------------------------------
def sales_steps(prefix: str = CITY_PREFIX, types=RESIDENTIAL_TYPES, max_area: float = MAX_AREA_M2,
                bounds: tuple[float, float] = PRICE_M2_BOUNDS):
    """The cumulative cleaning filters of the sales, as ``(label, condition)`` pairs."""
    area, price = F.col("surface_reelle_bati"), F.col("valeur_fonciere")
    return [
        ("commune_75", F.col("code_commune").startswith(prefix)),
        ("type_local", F.col("type_local").isin(*types)),
        ("valeurs", price.isNotNull() & area.isNotNull() & (area > 0) & (area <= max_area) & (price > 0)),
        ("prix_m2", F.try_divide(price, area).between(bounds[0], bounds[1])),
    ]


def silver_sales(raw: DataFrame, **bounds) -> DataFrame:
    """Residential sale lines of the city with price per m², district, year and month.

    Repeated lines stay: each line repeats its sale's total price, as in the source.
    """
    kept = raw
    for _, cond in sales_steps(**bounds):
        kept = kept.where(cond)
    date = F.try_to_date("date_mutation", "yyyy-MM-dd")
    return kept.select(
        "id_mutation",
        date.alias("date_mutation"),
        F.year(date).alias("annee"),
        F.month(date).alias("mois"),
        district_from_commune("code_commune").alias("arrondissement"),
        "code_commune",
        "adresse_nom_voie",
        "code_postal",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "valeur_fonciere",
        F.try_divide("valeur_fonciere", "surface_reelle_bati").alias("prix_m2"),
        "latitude",
        "longitude",
    )


# --- rents, social housing, income ---------------------------------------------------------
def silver_rents(raw: DataFrame) -> DataFrame:
    """Reference rents with a district (characters 4-5 of the quarter code) and a position."""
    lat, lon = lat_lon("geo_point_2d")
    return raw.where(F.col("loyer_ref").isNotNull()).select(
        "annee",
        district_from_code("code_quartier_insee", 4).alias("arrondissement"),
        "id_quartier", "nom_quartier", "secteur", "nb_pieces", "epoque", "type_location",
        "loyer_ref", "loyer_max", "loyer_min", "code_quartier_insee",
        lat.alias("latitude"), lon.alias("longitude"),
    )


def silver_social_housing(raw: DataFrame) -> DataFrame:
    """Financed programmes with the district read from free text (first run of digits)."""
    lat, lon = lat_lon("geo_point_2d")
    arr = first_int("arrondissement")
    return (
        raw.select("*", arr.alias("_arr"))
        .where(F.col("annee").isNotNull() & F.col("_arr").isNotNull())
        .select(
            "id_livraison", "annee", F.col("_arr").alias("arrondissement"), "adresse", "code_postal",
            "bailleur", "nb_logements", "nb_plai", "nb_plus", "nb_plus_cd", "nb_pls",
            "mode_realisation", "nature_programme", lat.alias("latitude"), lon.alias("longitude"),
        )
    )


INCOME_COLUMNS = {
    "dec_med21": "revenu_median",
    "dec_tp6021": "taux_pauvrete",
    "dec_q121": "q1_revenu",
    "dec_q321": "q3_revenu",
    "dec_d121": "d1_revenu",
    "dec_d921": "d9_revenu",
    "dec_rd21": "rapport_interdecile",
    "dec_gi21": "indice_gini",
    "dec_pimp21": "part_imposition",
    "dec_s80s2021": "ratio_s80_s20",
}


def silver_income(raw: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """City blocks' income statistics, decimal-comma text parsed to numbers."""
    parsed = raw.where(F.col("iris").startswith(prefix)).select(
        F.col("iris").alias("code_iris"),
        F.substring("iris", 1, 5).alias("code_commune"),
        district_from_code("iris", 4).alias("arrondissement"),
        *[decimal_comma_number(src).alias(dst) for src, dst in INCOME_COLUMNS.items()],
    )
    return parsed.where(F.col("revenu_median").isNotNull())


# --- zones and blocks ----------------------------------------------------------------------
def _polygons(raw: DataFrame, srid: int) -> F.Column:
    """The polygon of each row: GeoJSON text is parsed, a geometry struct from a file reader is taken as it is."""
    if isinstance(raw.schema["geometry"].dataType, StructType):
        return F.col("geometry")
    return geometry_from_geojson("geometry", srid=srid, expected="Polygon")


def silver_zones(raw: DataFrame) -> DataFrame:
    """District polygons with number, commune code, name and area."""
    return raw.select(
        F.col("c_ar").alias("arrondissement"),
        F.col("c_arinsee").alias("code_insee"),
        F.col("l_ar").alias("nom_arrondissement"),
        F.col("surface").alias("surface_m2"),
        _polygons(raw, WGS84).alias("geometry"),
    )


def silver_blocks(raw: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """City census blocks, polygons converted from Lambert-93 to WGS84.

    ``raw`` holds GeoJSON text in Lambert-93, or a geometry struct as read by
    the shapefile source.
    """
    return raw.where(F.col("insee_com").startswith(prefix)).select(
        *[F.col(c).alias(c) for c in ("code_iris", "nom_iris", "insee_com", "nom_com")],
        reproject_to_wgs84(_polygons(raw, LAMBERT93)).alias("geometry"),
    )


# --- located layers ------------------------------------------------------------------------
def record_fields(ddl: str) -> F.Column:
    return F.from_json(F.col("fields"), ddl)


def silver_green_spaces(raw: DataFrame, zones: ZoneGrid) -> DataFrame:
    """Each green space once per district its polygon touches, whole area each time."""
    f = record_fields(
        "nsq_espace_vert long, nom_ev string, type_ev string, categorie string, "
        "surface_totale_reelle double, ouvert_ferme string"
    )
    spaces = raw.select(
        "record_id",
        f["nsq_espace_vert"].alias("id_ev"),
        f["nom_ev"].alias("nom"),
        f["type_ev"].alias("type"),
        f["categorie"].alias("categorie"),
        f["surface_totale_reelle"].alias("surface_m2"),
        f["ouvert_ferme"].alias("ouvert"),
        geometry_from_geojson("geometry", expected="Polygon").alias("geometry"),
    )
    return zones.join_intersecting(spaces, "record_id", "geometry", "arrondissement").select(
        "record_id", "id_ev", "nom", "type", "categorie", "surface_m2", "ouvert", "arrondissement", "geometry"
    )


def point_coordinates(raw: DataFrame) -> DataFrame:
    """Longitude and latitude of GeoJSON Point geometries (NULL for other types or junk).

    The text is parsed once into a column, then both coordinates are read from it.
    """
    parsed = raw.select("*", F.from_json("geometry", "type string, coordinates array<double>").alias("_pt"))
    is_point = F.col("_pt.type") == "Point"
    return parsed.select(
        *raw.columns,
        F.when(is_point, F.get(F.col("_pt.coordinates"), 0)).alias("longitude"),
        F.when(is_point, F.get(F.col("_pt.coordinates"), 1)).alias("latitude"),
    )


def silver_transit_stations(raw: DataFrame, zones: ZoneGrid) -> DataFrame:
    """Transit stations strictly inside a district, tagged with it."""
    f = record_fields("nom_gares string, mode string, res_com string")
    pts = point_coordinates(raw).select(
        "record_id", f["nom_gares"].alias("nom_station"), f["mode"].alias("mode"),
        f["res_com"].alias("ligne"), "longitude", "latitude",
    )
    located = zones.locate_points(pts, "longitude", "latitude", "arrondissement", how="inner")
    return located.select("record_id", "nom_station", "mode", "ligne", "arrondissement", "longitude", "latitude")


def silver_bike_stations(raw: DataFrame, prefix: str = CITY_PREFIX) -> DataFrame:
    """Bike-share stations of the city's communes with their capacity (district attached later)."""
    f = record_fields(
        "stationcode string, name string, capacity string, nom_arrondissement_communes string, "
        "code_insee_commune string"
    )
    return (
        point_coordinates(raw)
        .select("record_id", f.alias("f"), "longitude", "latitude")
        .where(F.col("f.code_insee_commune").startswith(prefix))
        .select(
            "record_id",
            F.col("f.stationcode").alias("id_station"),
            F.col("f.name").alias("nom_station"),
            F.col("f.capacity").try_cast("double").try_cast("int").alias("capacity"),
            F.col("f.nom_arrondissement_communes").alias("arrondissement_nom"),
            F.col("f.code_insee_commune").alias("code_insee_commune"),
            "longitude",
            "latitude",
        )
    )


def silver_facilities(raw: DataFrame, zones: ZoneGrid, prefix: str = CITY_PREFIX) -> DataFrame:
    """City facilities with coordinates, reprojected to WGS84 and tagged with their district."""
    lon, lat = lambert93_to_wgs84("lambert_x", "lambert_y")
    kept = raw.where(
        F.col("code_commune").startswith(prefix) & F.col("lambert_x").isNotNull() & F.col("lambert_y").isNotNull()
    ).select(
        "type_equipement", "type_label", "domaine", "sous_domaine", "code_commune",
        lon.alias("longitude"), lat.alias("latitude"),
    )
    located = zones.locate_points(kept, "longitude", "latitude", "arrondissement", how="left")
    return located.select(
        "type_equipement", "type_label", "domaine", "sous_domaine", "code_commune",
        "arrondissement", "longitude", "latitude",
    )


MONUMENT_FIELDS = {
    "Reference": "id_monument",
    "Denomination_de_l_edifice": "nom",
    "Adresse_forme_editoriale": "adresse",
    "Nature_de_la_protection": "nature_protection",
    "Typologie_de_la_protection": "type_protection",
    "Date_et_typologie_de_la_protection": "date_protection",
    "Siecle_de_la_campagne_principale_de_construction": "siecle",
}


def silver_monuments(raw: DataFrame, zones: ZoneGrid, department: str = CITY_PREFIX) -> DataFrame:
    """Listed monuments of the department that have a position, tagged with their district."""
    ddl = ", ".join(f"{k} string" for k in [*MONUMENT_FIELDS, "Departement_format_numerique",
                                                "coordonnees_au_format_WGS84"])
    f = record_fields(ddl)
    pos = f["coordonnees_au_format_WGS84"]
    lat, lon = lat_lon(pos)
    kept = raw.where((f["Departement_format_numerique"] == department) & pos.isNotNull()).select(
        "record_id", *[f[k].alias(v) for k, v in MONUMENT_FIELDS.items()],
        lat.alias("latitude"), lon.alias("longitude"),
    )
    located = zones.locate_points(kept, "longitude", "latitude", "arrondissement", how="left")
    return located.select("record_id", *MONUMENT_FIELDS.values(), "arrondissement", "latitude", "longitude")


def silver_restaurants(raw: DataFrame, zones: ZoneGrid) -> DataFrame:
    """Restaurants and bars strictly inside a district; name and cuisine where present."""
    f = record_fields("type string, name string, cuisine string")
    pts = point_coordinates(raw).select(
        "record_id", f["name"].alias("name"), f["type"].alias("type"), f["cuisine"].alias("cuisine"),
        "longitude", "latitude",
    )
    located = zones.locate_points(pts, "longitude", "latitude", "arrondissement", how="inner")
    return located.select("record_id", "name", "type", "cuisine", "arrondissement", "longitude", "latitude")


def silver_health(raw: DataFrame, zones: ZoneGrid, prefix: str = CITY_PREFIX) -> DataFrame:
    """City practitioners with a usable position, tagged with their district."""
    lat, lon = lat_lon("coordonnees")
    kept = (
        raw.where(F.col("code_insee").startswith(prefix) & F.col("coordonnees").isNotNull())
        .select(
            F.col("nom_du_professionnel").alias("nom"), "profession", "adresse", "commune", "code_insee",
            lat.alias("latitude"), lon.alias("longitude"),
        )
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )
    located = zones.locate_points(kept, "longitude", "latitude", "arrondissement", how="left")
    return located.select(
        "nom", "profession", "adresse", "commune", "code_insee", "arrondissement", "latitude", "longitude"
    )


LANE_FIELDS = ("nom", "amenagement", "cote_amenagement", "sens", "coronapiste", "voie_a_sens_unique")


def silver_cycle_lanes(raw: DataFrame, zones: ZoneGrid) -> DataFrame:
    """Each cycle-lane segment once per district its line touches; the source's district is ignored."""
    f = record_fields(", ".join(f"{k} string" for k in LANE_FIELDS))
    lanes = raw.select("record_id", *[f[k].alias(k) for k in LANE_FIELDS],
                       geometry_from_geojson("geometry", expected="LineString").alias("geometry"))
    return zones.join_intersecting(lanes, "record_id", "geometry", "arrondissement").select(
        "record_id", "arrondissement", *LANE_FIELDS, "geometry"
    )


# --- tabular sources -----------------------------------------------------------------------
def silver_trees(raw: DataFrame) -> DataFrame:
    """Trees with the district parsed from free text (no spatial join) and a position."""
    lat, lon = lat_lon("geo_point_2d")
    return (
        raw.select("*", first_int("arrondissement").alias("_arr"))
        .where(F.col("_arr").isNotNull())
        .select(
            F.col("idbase").alias("id_arbre"), F.col("_arr").alias("arrondissement"),
            "type_emplacement", "domanialite", F.col("libelle_francais").alias("nom_commun"),
            "genre", "espece", "hauteur_m", F.col("circonference_cm").alias("circonf_cm"),
            F.col("stade_developpement").alias("stade"), "remarquable",
            lat.alias("latitude"), lon.alias("longitude"),
        )
    )


# Indicator columns of the crime table, in their published order; indicators
# that are not listed here follow, in order of first appearance in the file.
CRIME_COLUMNS = [
    "coups_et_blessures_volontaires",
    "vols_sans_violence_contre_des_personnes",
    "cambriolages_de_logement",
    "vols_de_vehicules",
    "destructions_et_degradations_volontaires",
    "escroqueries_et_fraudes_aux_moyens_de_paiement",
    "usage_de_stupefiants",
    "violences_sexuelles",
]


def crime_column_order(found: list[str]) -> list[str]:
    """Published order first, then any new indicator in the order given."""
    return [c for c in CRIME_COLUMNS if c in found] + [c for c in found if c not in CRIME_COLUMNS]


def crime_indicators(raw: DataFrame, department: str = CITY_PREFIX) -> DataFrame:
    """Column names of the department's indicators, in order of first appearance in the file."""
    return (
        raw.where(F.col("code_departement") == department)
        .groupBy(column_slug("indicateur").alias("indicator"))
        .agg(F.min("num_ligne").alias("first_line"))
        .where(F.col("indicator") != "")
    )


def silver_crime(raw: DataFrame, indicators: list[str], department: str = CITY_PREFIX) -> DataFrame:
    """One row per year, one text column per indicator: the first usable rate in file order.

    ``indicators`` are the column names (see :func:`crime_indicators`); a rate
    that is NULL or ``'NA'`` is not usable.
    """
    rate = F.col("taux_pour_mille")
    usable = rate.isNotNull() & (F.trim(rate) != "NA")
    kept = raw.where(F.col("code_departement") == department).select(
        "annee", column_slug("indicateur").alias("_ind"), rate.alias("_rate"), "num_ligne", usable.alias("_ok")
    )
    wide = kept.groupBy("annee").pivot("_ind", indicators).agg(
        F.min_by(F.when(F.col("_ok"), F.col("_rate")), F.when(F.col("_ok"), F.col("num_ligne")))
    )
    return wide.select("annee", *[F.col(f"`{i}`") for i in indicators], F.lit(department).alias("departement"))


def silver_noise(raw: DataFrame, year_col: str = "annee") -> DataFrame:
    """Yearly road-noise levels from a wide measurement file.

    ``lden_moyen`` is the row mean of every column whose name contains ``Lden``
    or ``lden``, ``ln_moyen`` that of the columns containing ``' Ln '`` or
    ``ln_``; both to 1 dp half to even. Rows without a day-evening-night level
    are dropped.
    """
    from zonal.functions.columns import row_mean
    from zonal.functions.rounding import round_half_even

    lden = [c for c in raw.columns if "Lden" in c or "lden" in c]
    ln = [c for c in raw.columns if (" Ln " in c or "ln_" in c) and c not in lden]
    out = raw.select(
        F.col(year_col).cast("int").alias("annee"),
        round_half_even(row_mean([F.col(f"`{c}`") for c in lden]), 1).alias("lden_moyen"),
        round_half_even(row_mean([F.col(f"`{c}`") for c in ln]), 1).alias("ln_moyen"),
    )
    return out.where(F.col("lden_moyen").isNotNull())


def exposure_columns(columns: list[str]) -> tuple[dict[str, int], dict[str, str]]:
    """Columns of the wide air-exposure file: district columns with their number, and city totals by pollutant.

    The source spells its headings with blanks and capitals or in lower case with underscores; both are read.
    """
    districts, totals = {}, {}
    for c in columns:
        key = re.sub(r"[^a-z0-9]+", "_", c.lower())
        if "ardt_soumis" in key and "no2" in key:
            districts[c] = int("".join(re.findall("[0-9]", key.split("ardt")[0])))
        elif "parisiens_soumis" in key:
            totals["no2" if "no2" in key else "pm25"] = c
    return districts, totals


def silver_air_exposure(raw: DataFrame, year_col: str = "annee") -> DataFrame:
    """Per-district NO2 exposure columns renamed ``arr_NN_nb_personnes_no2`` plus two city totals."""
    districts, totals = exposure_columns(raw.columns)
    names = {c: f"arr_{n:02d}_nb_personnes_no2" for c, n in districts.items()}
    names |= {totals[p]: f"{p}_parisiens_depasse_vr" for p in ("pm25", "no2") if p in totals}
    out = raw.select(
        F.col(year_col).cast("int").alias("annee"),
        *[plain_number(F.col(f"`{c}`").cast("string")).alias(name) for c, name in names.items()])
    return out.where(F.col("annee").isNotNull())
