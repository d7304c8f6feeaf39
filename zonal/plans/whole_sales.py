"""Prices of whole sales, and estimates of what a home should cost.

A sale's total price is repeated on each of its lines, so dividing it by the
area of one line overstates the price of sales with several lots. Here all
lots of a sale are taken together.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.columns import district_from_commune
from zonal.plans.silver import CITY_PREFIX, MAX_AREA_M2, PRICE_M2_BOUNDS, RESIDENTIAL_TYPES
from zonal.session import materialize

ACCESSORY_TYPE = "Dépendance"
SALE_KEY = ("id_mutation", "date_mutation", "code_commune")
#: What tells one home of a commune from another.
HOME_COLUMNS = ("adresse_nom_voie", "type_local", "surface_reelle_bati", "nombre_pieces_principales")


def whole_sale_prices(raw: DataFrame) -> DataFrame:
    """Price per m² of every sale that consists of homes and their accessories only; see :func:`whole_sales`."""
    return whole_sales(raw).drop("home")


def whole_sales(raw: DataFrame) -> DataFrame:
    """Price per m² of every sale that consists of homes and their accessories only, with one of its homes.

    ``home`` is what the source tells of the home: street, type, area and rooms. Repeated lines count once. A sale with any other kind of property, a home without a usable area or a price
    per m² outside the accepted range is left out whole.
    """
    kind, area = F.col("type_local"), F.col("surface_reelle_bati")
    home = F.coalesce(kind.isin(*RESIDENTIAL_TYPES), F.lit(False))
    accessory = kind.isNull() | (kind == ACCESSORY_TYPE)
    usable = F.coalesce((area > 0) & (area <= MAX_AREA_M2), F.lit(False))
    sales = raw.where(F.col("code_commune").startswith(CITY_PREFIX)).distinct().groupBy(*SALE_KEY).agg(
        F.count_if(home).alias("nb_logements"),
        F.count_if(accessory).alias("nb_annexes"),
        F.count_if(~(home | accessory) | (home & ~usable)).alias("_unfit"),
        F.sum(F.when(home, area)).alias("surface"),
        F.max("valeur_fonciere").alias("valeur"),
        F.max(F.when(home, F.struct(*HOME_COLUMNS))).alias("home"),
    )
    price = F.try_divide("valeur", "surface")
    return sales.where((F.col("nb_logements") > 0) & (F.col("_unfit") == 0) & (F.col("valeur") > 0)
                       & price.between(*PRICE_M2_BOUNDS)).select(
        "id_mutation", F.try_to_date("date_mutation", "yyyy-MM-dd").alias("date_mutation"), "code_commune",
        district_from_commune("code_commune").alias("arrondissement"),
        "nb_logements", "nb_annexes", "surface", "valeur", price.alias("prix_m2"), "home")


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Successive sales of the same home in different years: ``first`` and ``then`` (years) and ``growth``, the log of the price ratio.

    ``sales`` come from :func:`whole_sales`. There are no house numbers, so homes that agree in commune, street, type, area and
    rooms count as one. Homes of which any of these is unknown, and sales of several homes, are left out.
    """
    known = sales.where((F.col("nb_logements") == 1) & F.concat(*(F.col(f"home.{c}").cast("string") for c in HOME_COLUMNS)).isNotNull())
    before = lambda c: F.lag(c).over(Window.partitionBy("code_commune", "home").orderBy("date_mutation", "id_mutation"))
    return known.select(
        before(F.year("date_mutation")).alias("first"), F.year("date_mutation").alias("then"),
        F.log(F.col("prix_m2") / before("prix_m2")).alias("growth")).where("first <> then")


def home_price_index(sales: DataFrame) -> DataFrame:
    """Yearly price index from homes sold more than once, 100 in the first year, so that a changing mix of homes doesn't move it.

    The years' levels are those that fit the price changes of all pairs of sales best, by least squares. A year that
    no chain of pairs links to the first one has no index.
    """
    pairs = repeat_sales(sales).groupBy("first", "then").agg(F.count("*").alias("n"), F.sum("growth").alias("growth")).collect()
    years = sorted({y for p in pairs for y in (p["first"], p["then"])})  # one row for each two years, however many sales
    at = {year: i for i, year in enumerate(years)}
    links, growth = np.zeros((len(years), len(years))), np.zeros(len(years))
    for p in pairs:
        a, b = at[p["first"]], at[p["then"]]
        links[[a, b], [b, a]] += p["n"]
        growth[a] -= p["growth"]
        growth[b] += p["growth"]
    linked = [0] if years else []
    for i in linked:
        linked += [j for j in np.flatnonzero(links[i]).tolist() if j not in linked]
    level, free = {0: 0.0}, linked[1:]
    if free:
        equations = np.diag(links.sum(axis=1)) - links
        level |= zip(free, np.linalg.solve(equations[np.ix_(free, free)], growth[free]).tolist())
    rows = [(year, int(links[i].sum()), 100 * math.exp(level[i]) if i in level else None) for year, i in at.items()]
    return sales.sparkSession.createDataFrame(rows, "annee int, nb_paires long, indice double")


#: What the price model knows of a sale beside its commune.
_TRAITS = {
    "_time": "datediff(date_mutation, date'2000-01-01') / 365.25",
    "_log_area": "ln(surface)",
    "_log_homes": "ln(nb_logements)",
    "_log_accessories": "ln(1 + nb_annexes)",
    "_accessories_per_home": "nb_annexes / nb_logements",
    "_accessories_per_area": "nb_annexes / surface",
}


def sale_price_estimate(whole_sales: DataFrame) -> DataFrame:
    """Estimated next to actual price per m² for every sale of the last year, learned from the earlier years.

    A linear model of the logarithm of the price: commune, date, area, and numbers of homes and accessories.
    Only earlier years' prices enter it. Estimates stay in the range that prices are accepted in. Without
    earlier years there is nothing to learn from, and the result is empty.
    """
    sales = materialize(whole_sales.withColumns({name: F.expr(sql) for name, sql in _TRAITS.items()}))
    year = F.year("date_mutation")
    last = sales.select(F.max(year)).scalar()
    earlier = sales.where(year < last).withColumn("_log_price", F.log("prix_m2"))
    columns = ["id_mutation", "date_mutation", "code_commune", "prix_m2"]
    if earlier.isEmpty():
        return sales.where(F.lit(False)).select(*columns, F.lit(0.0).alias("prix_m2_estime"))
    model = Pipeline(stages=[
        StringIndexer(inputCol="code_commune", outputCol="_commune_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="_commune_no", outputCol="_commune", handleInvalid="keep"),
        VectorAssembler(inputCols=["_commune", *_TRAITS], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log_price", predictionCol="_estimate", regParam=0.001),
    ]).fit(earlier)
    low, high = (F.lit(b) for b in PRICE_M2_BOUNDS)
    return model.transform(sales.where(year == last)).select(
        *columns, F.least(F.greatest(F.exp("_estimate"), low), high).alias("prix_m2_estime"))
