"""Median prices by span and by street against all sale lines."""

import re
import unicodedata
from collections import defaultdict
from datetime import date
from statistics import median

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_rows
from zonal import jobs
from zonal.plans.price_spans import monthly_prices, price_medians_by_span
from zonal.plans.streets import plain_street, social_housing_street_prices


def test_medians_of_all_spans(spark, sf001):
    lines = defaultdict(list)
    for r in jobs.silver_sales(spark, sf001).select("arrondissement", "date_mutation", "prix_m2").collect():
        lines[r[0]].append((r[1].year * 12 + r[1].month, r[2]))
    got = jobs.price_medians_by_span(spark, sf001).toPandas()
    number = lambda d: d.year * 12 + d.month
    span = [m for own in lines.values() for m, _ in own]
    expected_rows = 0
    for district, rows in got.groupby("arrondissement"):
        month, price = (np.array(c) for c in zip(*lines[district]))
        months = range(min(span), max(span) + 1)
        expected_rows += sum(((month >= a) & (month <= b)).any() for a in months for b in months if a <= b)
        for r in rows.sample(min(len(rows), 300), random_state=1).itertuples():
            own = price[(month >= number(r.debut)) & (month <= number(r.fin))]
            assert r.debut.day == r.fin.day == 1 and r.nb_ventes == len(own)
            assert max((own < r.prix_m2_median).sum(), (own > r.prix_m2_median).sum()) <= 0.51 * len(own) + 1
            assert own.min() <= r.prix_m2_median <= own.max()
    assert len(got) == expected_rows


def test_spans_of_few_lines(spark):
    rows = [(1, date(2020, 1, 5), 10.0), (1, date(2020, 3, 5), 30.0), (1, date(2020, 3, 9), 50.0), (2, date(2020, 2, 1), 7.0)]
    table = spark.createDataFrame(rows, "arrondissement int, date_mutation date, prix_m2 double")
    got = {(r[0], r[1].month, r[2].month): (r[3], r[4]) for r in price_medians_by_span(monthly_prices(table)).collect()}
    assert got == {(1, 1, 1): (1, 10.0), (1, 1, 2): (1, 10.0), (1, 1, 3): (3, 30.0), (1, 2, 3): (2, 30.0), (1, 3, 3): (2, 30.0),
                   (2, 1, 2): (1, 7.0), (2, 1, 3): (1, 7.0), (2, 2, 2): (1, 7.0), (2, 2, 3): (1, 7.0)}
    assert price_medians_by_span(monthly_prices(table.limit(0))).count() == 0


def plain(name):
    name = "".join(c for c in unicodedata.normalize("NFD", (name or "").upper()) if unicodedata.category(c) != "Mn")
    return re.sub("^[^A-Z]+", "", re.sub("[^A-Z0-9]+", " ", name)).rstrip() or None


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b))) and len(b) - len(a) <= 1


def test_street_prices_of_all_programmes(spark, sf001):
    _, programmes = duckdb_rows(sf001, "SELECT DISTINCT id_livraison, adresse, code_postal FROM social_programs")
    streets = defaultdict(lambda: defaultdict(list))
    for r in jobs.silver_sales(spark, sf001).select("code_commune", "adresse_nom_voie", "prix_m2").collect():
        if plain(r[1]):
            streets[r[0][-2:]][plain(r[1])].append(r[2])
    expected = []
    for programme, address, postcode in programmes:
        own, name = streets[postcode[-2:]] if (postcode or "").startswith("75") else {}, plain(address)
        street = name if name in own else min((s for s in own if name and one_apart(s, name)), default=None)
        expected.append((programme, street, len(own[street]) if street else 0, median(own[street]) if street else None))
    assert sum(e[1] is not None for e in expected) > 10
    assert_same_rows(jobs.social_housing_street_prices(spark, sf001).collect(), expected)


def test_streets_written_differently(spark):
    names = ["12 bis, rue de l'Église", "RUE DE L EGLISE", "école", "12", "", None, "Ça-Ñ  8 "]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(plain_street(F.col("n"))).collect()]
    assert got == [plain(n) for n in names] and got[1] == "RUE DE L EGLISE"
    programmes = spark.createDataFrame([("a", "3 RUE DES LILA", "75011"), ("a", "3 RUE DES LILA", "75011"), ("b", "RUE DES LILAS", "92011"), ("c", None, None)],
                                       "id_livraison string, adresse string, code_postal string")
    sales = spark.createDataFrame([("75111", "Rue des Lilas", 10.0), ("75111", "RUE DES LILAC", 20.0), ("75111", "RUE DES LILAC", 30.0)],
                                  "code_commune string, adresse_nom_voie string, prix_m2 double")
    assert_same_rows(social_housing_street_prices(programmes, sales).collect(), [("a", "RUE DES LILAC", 2, 25.0), ("b", None, 0, None), ("c", None, 0, None)])
