"""Indicators per resident, nuisance trends, source periods, price estimates and sales releases."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_rows
from zonal import jobs
from zonal.plans import environment, whole_sales
from zonal.plans.releases import store_release, update_sales
from zonal.plans.silver import silver_sales
from zonal.sources.tables import read_table


def test_green_area_per_resident(spark, sf001):
    rows = jobs.green_area_per_resident(spark, sf001).collect()
    _, people = duckdb_rows(sf001, """
        SELECT CAST(substr(iris, 4, 2) AS INTEGER), sum(population) FROM (SELECT DISTINCT * FROM population)
        WHERE iris LIKE '75%' AND annee = (SELECT max(annee) FROM population) GROUP BY 1""")
    people = dict(people)
    green = {r.arrondissement: r for r in jobs.gold_green(spark, sf001).collect()}
    assert len(rows) == 20
    for r in rows:
        g = green[r.arrondissement]
        assert r.population == pytest.approx(people[r.arrondissement])
        assert (r.surface_verte_m2, r.nb_arbres) == (pytest.approx(g.surface_verte_m2), g.nb_arbres)
        if r.nb_arbres is not None:
            assert r.arbres_par_habitant == pytest.approx(r.nb_arbres / r.population)


def test_unknown_or_missing_residents_give_null(spark):
    green = spark.createDataFrame([(1, 10.0, 5), (2, 10.0, None), (3, 10.0, 5)],
                                  "arrondissement int, surface_verte_m2 double, nb_arbres long")
    people = spark.createDataFrame(
        [("751010101", 2022, 4.0), ("751010101", 2022, 4.0), ("751010102", 2022, None), ("751020101", 2022, 0.0),
         ("751030101", 2021, 9.0), ("921030101", 2022, 9.0)], "iris string, annee int, population double")
    rows = {r.arrondissement: r for r in environment.green_area_per_resident(green, people).collect()}
    assert (rows[1].population, rows[1].surface_verte_par_habitant, rows[1].arbres_par_habitant) == (4.0, 2.5, 1.25)
    assert rows[2].surface_verte_par_habitant is None and rows[2].arbres_par_habitant is None
    assert rows[3].population is None and rows[3].annee == 2022


def test_nuisance_trends(spark):
    noise = spark.createDataFrame([(2011, 60.0, None, 50.0), (2010, 61.0, 63.0, 51.0), (2012, None, None, 49.0)],
                                  "annee int, quai_lden_dba double, rue_lden_dba double, quai_ln_dba double")
    air = spark.createDataFrame([(2015, 100, None), (2014, 130, 7)],
                                "annee int, parisiens_soumis_no2 long, parisiens_soumis_pm25 long")
    crime = spark.createDataFrame([(2016, " 1,25 ", "75"), (2017, "1.5", "75"), (2018, "n.c.", "75")],
                                  "annee int, vols string, departement string")
    got = {(r.mesure, r.annee): (r.valeur, r.ecart) for r in environment.nuisance_trends(noise, air, crime).collect()}
    assert got == {
        ("lden", 2010): (62.0, 0.0), ("lden", 2011): (60.0, -2.0), ("ln", 2010): (51.0, 0.0), ("ln", 2011): (50.0, -1.0),
        ("no2", 2014): (130.0, 0.0), ("no2", 2015): (100.0, -30.0), ("pm25", 2014): (7.0, 0.0),
        ("vols", 2016): (1.25, 0.0), ("vols", 2017): (1.5, 0.25)}


def test_source_periods(spark, sf001):
    rows = {r.source: r for r in jobs.source_periods(spark, sf001).collect()}
    con = duckdb.connect()
    for name, year in {"mutations": "CAST(left(date_mutation, 4) AS INTEGER)", "social_programs": "annee",
                       "feed_polls": "year(polled_at)", "population": "annee"}.items():
        years, n = con.execute(
            f"SELECT list(DISTINCT {year}) FILTER ({year} IS NOT NULL), count(*) FROM '{sf001}/{name}.parquet'").fetchone()
        r = rows[name]
        assert (r.annee_min, r.annee_max, r.nb_lignes) == (min(years), max(years), n)
        assert r.annees_manquantes == [y for y in range(min(years), max(years)) if y not in years]
    assert len(rows) == 8


def test_noise_and_exposure_tables(spark, sf001):
    noise = jobs.silver_noise(spark, sf001)
    assert noise.columns == ["annee", "lden_moyen", "ln_moyen"] and noise.where("lden_moyen is null").count() == 0
    exposure = jobs.silver_air_exposure(spark, sf001)
    assert {"arr_01_nb_personnes_no2", "arr_20_nb_personnes_no2", "no2_parisiens_depasse_vr",
            "pm25_parisiens_depasse_vr"} < set(exposure.columns)


def test_estimates_beat_commune_medians(spark, sf001):
    sales = jobs.whole_sale_prices(spark, sf001)
    got = whole_sales.sale_price_estimate(sales).toPandas()
    known = sales.toPandas()
    years = known.date_mutation.map(lambda d: d.year)
    earlier = known[years < years.max()]
    assert len(got) == (years == years.max()).sum() and (got.prix_m2_estime > 0).all()
    plain = got.code_commune.map(earlier.groupby("code_commune").prix_m2.median()).fillna(earlier.prix_m2.median())
    error = lambda estimate: ((estimate - got.prix_m2).abs() / got.prix_m2).median()
    assert error(got.prix_m2_estime) < error(plain) * (1 if len(got) >= 500 else 1.1)


def test_no_estimates_without_earlier_years(spark, sf0001):
    sales = jobs.whole_sale_prices(spark, sf0001)
    assert whole_sales.sale_price_estimate(sales.where(F.year("date_mutation") == 2021)).count() == 0


def test_release_replaces_the_years_it_covers(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "mutations")
    path = os.path.join(str(tmp_path), "sales")
    first = store_release(lines.where("date_mutation < '2024-07-01'"), path, "a", keep_other_years=False)
    before = {r.annee: r["count"] for r in first.groupBy("annee").count().collect()}
    second = lines.where("date_mutation >= '2020-01-01'")
    rows = update_sales(first, second, path, "b").collect()
    stored = spark.read.parquet(path).drop("livraison")
    columns = [c for c in silver_sales(lines).columns]
    assert_same_rows(stored.select(columns).collect(), silver_sales(lines).collect())
    assert {r.annee: r.nb_avant for r in rows} == before
    assert {r.annee for r in rows if not r.remplacee} == {2019}
    again = update_sales(spark.read.parquet(path), second, path, "b").collect()
    assert all(r.nb_avant == r.nb_apres for r in again)
