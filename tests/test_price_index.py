"""Repeat-sales index against least squares over all pairs."""

import math
import random
from itertools import groupby

import numpy as np
import pytest

from zonal.plans.whole_sales import home_price_index, whole_sales

COLUMNS = ("id_mutation string, date_mutation string, code_commune string, adresse_nom_voie string, type_local string, "
           "surface_reelle_bati double, nombre_pieces_principales int, valeur_fonciere double")


def test_index_fits_all_pairs(spark):
    draw = random.Random(2)  # made up for the test: homes of a few streets, sold up to five times
    homes = [("7510" + draw.choice("123"), f"RUE {draw.choice('ABCDEFGH')}", draw.choice(["Maison", "Appartement"]),
              draw.choice([20.0, 30.0, 45.0]), draw.randint(1, 3)) for _ in range(400)]
    sales = [(f"s{i}", f"{draw.randint(2016, 2024)}-{draw.randint(1, 12):02}-0{draw.randint(1, 3)}", *h, 1000.0 * h[3] * draw.uniform(1, 9))
             for i, h in enumerate(homes)]
    accessory = [(s[0], s[1], s[2], s[3], "Dépendance", None, None, s[-1]) for s in sales[::3]]
    pairs = []
    for _, own in groupby(sorted(sales, key=lambda s: (s[2:7], s[1], s[0])), key=lambda s: s[2:7]):
        own = [(int(s[1][:4]), s[-1] / s[-3]) for s in own]
        pairs += [(a[0], b[0], math.log(b[1] / a[1])) for a, b in zip(own, own[1:]) if a[0] != b[0]]
    years = sorted({y for p in pairs for y in p[:2]})
    design = np.array([[(y == p[1]) - (y == p[0]) for y in years[1:]] for p in pairs], float)
    fitted = np.linalg.lstsq(design, np.array([p[2] for p in pairs]), rcond=None)[0]
    table = spark.createDataFrame(sales + sales[:50] + accessory, COLUMNS)
    got = {r.annee: r for r in home_price_index(whole_sales(table)).collect()}
    assert sorted(got) == years and len(pairs) > 100
    for year, level in zip(years, [0.0, *fitted]):
        assert got[year].indice == pytest.approx(100 * math.exp(level))
        assert got[year].nb_paires == sum(year in p[:2] for p in pairs)


def test_unlinked_years_have_no_index(spark):
    # made up for the test: 2020 and 2021 are linked, 2023 and 2024 only with each other; one home has no street
    rows = [("a", "2020-02-01", "75101", "RUE A", "Maison", 10.0, 2, 10000.0), ("b", "2021-02-01", "75101", "RUE A", "Maison", 10.0, 2, 20000.0),
            ("c", "2023-02-01", "75102", "RUE B", "Maison", 10.0, 2, 10000.0), ("d", "2024-02-01", "75102", "RUE B", "Maison", 10.0, 2, 30000.0),
            ("e", "2020-02-01", "75102", None, "Maison", 10.0, 2, 10000.0), ("f", "2024-02-01", "75102", None, "Maison", 10.0, 2, 30000.0)]
    got = {r.annee: (r.nb_paires, r.indice) for r in home_price_index(whole_sales(spark.createDataFrame(rows, COLUMNS))).collect()}
    assert got == {2020: (1, 100.0), 2021: (1, pytest.approx(200)), 2023: (1, None), 2024: (1, None)}
    assert home_price_index(whole_sales(spark.createDataFrame(rows[:1], COLUMNS))).count() == 0
