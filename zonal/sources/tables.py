"""Raw input tables with declared schemas.

Each raw table is read with an explicit schema, so codes stay text (a commune
code is never a number) and a changed source fails loudly instead of drifting.
Parquet scans keep predicate pushdown and column pruning, so a job that needs
two columns of a wide table reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "mutations": (
        "id_mutation string, date_mutation string, code_commune string, code_postal string, "
        "adresse_nom_voie string, type_local string, surface_reelle_bati double, "
        "nombre_pieces_principales int, valeur_fonciere double, longitude double, latitude double"
    ),
    "districts": "c_ar int, c_arinsee string, l_ar string, surface double, geometry string",
    "blocks": "code_iris string, nom_iris string, insee_com string, nom_com string, geometry string",
    "rent_refs": (
        "annee int, id_quartier int, nom_quartier string, secteur string, nb_pieces int, epoque string, "
        "type_location string, loyer_ref double, loyer_max double, loyer_min double, "
        "code_quartier_insee string, geo_point_2d string"
    ),
    "income_blocks": (
        "iris string, dec_med21 string, dec_tp6021 string, dec_q121 string, dec_q321 string, "
        "dec_d121 string, dec_d921 string, dec_rd21 string, dec_gi21 string, dec_pimp21 string, "
        "dec_s80s2021 string"
    ),
    "social_programs": (
        "id_livraison string, adresse string, code_postal string, annee int, bailleur string, "
        "nb_logements int, nb_plai int, nb_plus int, nb_plus_cd int, nb_pls int, "
        "mode_realisation string, arrondissement string, nature_programme string, geo_point_2d string"
    ),
    "crime_rates": (
        "num_ligne long, code_departement string, annee int, indicateur string, taux_pour_mille string"
    ),
    "facilities": (
        "type_equipement string, type_label string, domaine string, sous_domaine string, "
        "code_commune string, lambert_x double, lambert_y double"
    ),
    "trees": (
        "idbase long, arrondissement string, type_emplacement string, domanialite string, "
        "libelle_francais string, genre string, espece string, hauteur_m double, "
        "circonference_cm double, stade_developpement string, remarquable string, geo_point_2d string"
    ),
    "practitioners": (
        "nom_du_professionnel string, profession string, adresse string, commune string, "
        "code_insee string, coordonnees string"
    ),
    "opendata_records": "record_id long, dataset string, fields string, geometry string",
    "feed_polls": (
        "poll_id long, feed string, polled_at timestamp, landed_at timestamp, payload string"
    ),
    "population": "iris string, annee int, population double",
}

#: Yearly measurement files with one column per place; their columns change as places are added.
WIDE_TABLES = ("noise_levels", "air_exposure")


def raw_schema(name: str) -> StructType:
    """Declared schema of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema; wide tables keep the file's own columns."""
    if name in WIDE_TABLES:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))


def read_layer(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Records of one open-data map layer (``dataset`` column of ``opendata_records``)."""
    from pyspark.sql import functions as F

    return read_table(spark, data_dir, "opendata_records").where(F.col("dataset") == dataset)


class RawTables:
    """Lazy accessor for the raw tables of one data folder: ``RawTables(spark, d).mutations``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS or name in WIDE_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def layer(self, dataset: str) -> DataFrame:
        return read_layer(self.spark, self.data_dir, dataset)
