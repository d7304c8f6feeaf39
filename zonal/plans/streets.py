"""What homes cost on the streets where social housing is financed."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.operators.median import median_by
from zonal.session import materialize

#: Accented capitals and the letters that are left without the accent.
_ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]}
_ACCENTED = {c: plain for c, plain in _ACCENTED.items() if c == c.upper() and "A" <= plain <= "Z"}


def plain_street(name: Column) -> Column:
    """Street name in capitals without accents and punctuation, from its first letter on; NULL if nothing is left."""
    letters = F.translate(F.regexp_replace(F.upper(name), r"\p{Mn}", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    plain = F.rtrim(F.regexp_replace(F.regexp_replace(letters, "[^A-Z0-9]+", " "), "^[^A-Z]+", ""))
    return F.when(plain != "", plain)


def _shortened(name: Column) -> Column:
    """The name, and the name without each of its characters. Names that differ by one character have one of these in common."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def social_housing_street_prices(programmes: DataFrame, sales: DataFrame) -> DataFrame:
    """Sale lines and median price per m² on the street of every financed programme.

    ``programmes`` are raw rows, of which copies count once; ``sales`` are cleaned. Streets are compared within a district by
    :func:`plain_street`. Without an equal name the first one in order counts that differs by a single character.
    """
    known = sales.select(F.right("code_commune", F.lit(2)).alias("district"), plain_street(F.col("adresse_nom_voie")).alias("voie"), "prix_m2").where(
        "voie is not null")
    streets = materialize(known.groupBy("district", "voie").agg(F.count("*").alias("nb_ventes")))
    district = F.when(F.col("code_postal").startswith("75"), F.right("code_postal", F.lit(2)))
    asked = materialize(programmes.dropDuplicates(["id_livraison"]).select(
        "id_livraison", district.alias("district"), plain_street(F.col("adresse")).alias("name")))
    names = asked.select("district", "name").dropna().distinct()
    near = names.withColumn("part", F.explode(_shortened(F.col("name")))).join(
        streets.select("district", "voie", F.explode(_shortened(F.col("voie"))).alias("part")), ["district", "part"])
    differ = F.levenshtein("name", "voie")
    matched = materialize(near.where(differ <= 1).groupBy("district", "name").agg(F.min(F.struct(differ.alias("differ"), "voie"))["voie"].alias("voie")))
    on_street = known.join(matched.select("district", "voie").distinct(), ["district", "voie"], "left_semi")
    prices = streets.join(median_by(on_street, ["district", "voie"], {"prix_m2_median": "prix_m2"}), ["district", "voie"])
    return asked.join(matched, ["district", "name"], "left").join(prices, ["district", "voie"], "left").select(
        "id_livraison", "voie", F.coalesce("nb_ventes", F.lit(0)).alias("nb_ventes"), "prix_m2_median")
