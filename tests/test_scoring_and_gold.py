"""Scores, zero-fill order, comparisons and small cleaning rules, on rows built by the test."""

import pytest
from pyspark.sql import functions as F

from zonal.operators.scoring import add_normalized, add_scores, equal_interval_class
from zonal.plans import gold, silver


def test_normalisation(spark):
    df = spark.createDataFrame([(1, 10.0, 7.0), (2, 20.0, 7.0), (3, 40.0, 7.0)], "k int, a double, b double")
    got = add_normalized(df, {"na": "a", "nb": "b"}).orderBy("k").collect()
    assert [r.na for r in got] == [0.0, 33.3, 100.0]
    assert [r.nb for r in got] == [50.0, 50.0, 50.0]


def test_inverted_score_and_bounds(spark):
    rows = [(i, float(i * 3 % 7), float(10 + i)) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, pauv double, rev double")
    out = add_scores(df, {"s": ([("pauv", 0.5), ("rev", 0.5)], ("pauv",))}).collect()
    for r in out:
        assert 0 <= r.s <= 100
    lo, hi = min(p for _, p, _ in rows), max(p for _, p, _ in rows)
    r0 = [r for r in out if r.k == 0][0]
    n_p = round((0.0 - lo) / (hi - lo) * 100, 1)
    n_r = round((10.0 - 10.0) / 19.0 * 100, 1)
    assert r0.s == pytest.approx(round(0.5 * (100 - n_p) + 0.5 * n_r, 1))


def test_score_ignores_constant_shift(spark):
    base = [(i, float(i), float(i * i)) for i in range(5)]
    a = spark.createDataFrame(base, "k int, x double, y double")
    b = spark.createDataFrame([(k, x + 100, y) for k, x, y in base], "k int, x double, y double")
    spec = {"s": ([("x", 0.5), ("y", 0.5)], ())}
    assert [r.s for r in add_scores(a, spec).orderBy("k").collect()] == [
        r.s for r in add_scores(b, spec).orderBy("k").collect()]


def test_equal_interval_classes(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0), (4, None)], "k int, v double")
    assert [r.c for r in df.select(equal_interval_class(df, "v").alias("c")).orderBy("k").collect()] == [
        0, 3, 6, None]
    flat = spark.createDataFrame([(1, 4.0), (2, 4.0)], "k int, v double")
    assert [r.c for r in flat.select(equal_interval_class(flat, "v").alias("c")).collect()] == [3, 3]


def _gold_rows(spark):
    cols = gold.GOLD_ZONE_COLUMNS
    rows = []
    for z in (6, 19, 3):
        vals = {c: float(z) for c in cols}
        vals.update(arrondissement=z, nom_arrondissement=f"{z}e", prix_m2_median=10000.0 + z, taux_pauvrete=20.0 - z)
        rows.append(tuple(vals[c] for c in cols))
    ddl = ", ".join(f"{c} {'int' if c == 'arrondissement' else 'string' if c == 'nom_arrondissement' else 'double'}"
                    for c in cols)
    return spark.createDataFrame(rows, ddl)


def test_zone_fill_comes_after_pressure(spark):
    zones = spark.createDataFrame([(1, "1er", 1e6), (2, "2e", 2e6)], "arrondissement int, nom_arrondissement string, "
                                                                      "surface_m2 double")
    prices = spark.createDataFrame([(1, 10000.0), (2, 12000.0)], "arrondissement int, prix_m2_median double")
    income = spark.createDataFrame([(1, 20000.0, 15.0)], "arrondissement int, revenu_median double, "
                                                        "taux_pauvrete double")
    pressure = gold.gold_housing_pressure(zones, prices, income)
    filled = gold.assemble_zones(zones, [prices, income, pressure]).orderBy("arrondissement").collect()
    assert filled[0].indice_pression_immo == 20.0
    assert (filled[1].revenu_median, filled[1].taux_pauvrete, filled[1].indice_pression_immo) == (0.0, 0.0, 0.0)
    assert filled[1].surface_km2 == 2.0


def test_sales_bounds(spark):
    # sale lines made up for the test
    rows = [("a", "2021-01-01", "75111", "Appartement", area, price) for area, price in
            [(0.0, 1000.0), (1000.0, 600000.0), (1001.0, 600000.0), (10.0, 4999.9), (10.0, 5000.0),
             (10.0, 500000.0), (10.0, 500000.1), (10.0, None)]]
    rows.append(("b", "2021-01-01", "75056", "Maison", 50.0, 500000.0))
    rows.append(("c", "2021-01-01", "92001", "Maison", 50.0, 500000.0))
    rows.append(("d", "2021-01-01", "75111", "appartement", 50.0, 500000.0))
    df = spark.createDataFrame(rows, "id_mutation string, date_mutation string, code_commune string, type_local string, "
                                     "surface_reelle_bati double, valeur_fonciere double")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("code_postal", "string"), ("adresse_nom_voie", "string"), ("nombre_pieces_principales", "int"),
        ("longitude", "double"), ("latitude", "double")]])
    kept = silver.silver_sales(df).collect()
    assert sorted((r.surface_reelle_bati, r.valeur_fonciere) for r in kept) == [
        (10.0, 5000.0), (10.0, 500000.0), (50.0, 500000.0), (1000.0, 600000.0)]
    assert {r.arrondissement for r in kept} == {11, 56}


def test_noise_and_air_exposure(spark):
    # wide measurement rows made up for the test
    noise = spark.createDataFrame(
        [(2020, 60.0, None, 70.0, 50.0), (2021, None, None, None, 40.0)],
        "annee int, `Lden station A` double, `lden_b` double, `Lden C` double, `niveau Ln moyen` double",
    ).withColumnRenamed("niveau Ln moyen", "niveau Ln moyen")
    got = silver.silver_noise(noise.withColumnRenamed("niveau Ln moyen", "mesure Ln nuit")).collect()
    assert [(r.annee, r.lden_moyen) for r in got] == [(2020, 65.0)]
    air = spark.createDataFrame(
        [(2019, "1200", "30", "8", "5000", "7000")],
        "annee int, `Nbre 11ème ardt soumis NO2` string, `12ardt soumis NO2 (pers)` string, `5ème ardt soumis NO2` string, "
        "`Nbre Parisiens soumis à dépassement VR PM2.5` string, `Nbre Parisiens soumis à dépassement VR NO2` string",
    )
    r = silver.silver_air_exposure(air).first().asDict()
    assert r["arr_11_nb_personnes_no2"] == 1200.0 and r["arr_12_nb_personnes_no2"] == 30.0
    assert r["arr_05_nb_personnes_no2"] == 8.0
    assert r["pm25_parisiens_depasse_vr"] == 5000.0 and r["no2_parisiens_depasse_vr"] == 7000.0


def test_green_counts_named_spaces_but_adds_all_area(spark):
    zones = spark.createDataFrame([(1,), (2,), (3,)], "arrondissement int")
    # green-space rows made up for the test: one unnamed, one touching two districts
    green = spark.createDataFrame(
        [(1, "Parc", 100.0), (1, None, 50.0), (2, "Parc", 100.0), (None, "Loin", 7.0), (3, None, None)],
        "arrondissement int, nom string, surface_m2 double",
    )
    trees = spark.createDataFrame([(1,), (1,), (None,)], "arrondissement int")
    health = spark.createDataFrame([(2,)], "arrondissement int")
    got = {r.arrondissement: r for r in gold.gold_green(zones, green, trees, health).collect()}
    assert (got[1].nb_espaces_verts, got[1].surface_verte_m2, got[1].nb_arbres) == (1, 150.0, 2)
    assert (got[2].nb_espaces_verts, got[2].surface_verte_m2, got[2].nb_arbres, got[2].nb_pros_sante) == (1, 100.0,
                                                                                                       None, 1)
    assert (got[3].nb_espaces_verts, got[3].surface_verte_m2) == (0, 0.0)


def test_amenity_counts_are_null_when_absent(spark):
    zones = spark.createDataFrame([(1,), (2,)], "arrondissement int")
    fac = spark.createDataFrame([(1, "Commerces"), (1, "Commerces"), (2, "Enseignement"), (None, "Commerces")],
                                "arrondissement int, domaine string")
    empty = spark.createDataFrame([], "arrondissement int")
    got = {r.arrondissement: r for r in gold.gold_amenities(zones, fac, empty, empty).collect()}
    assert (got[1].nb_commerces, got[1].nb_scolaire, got[1].nb_restos_bars) == (2, None, None)
    assert (got[2].nb_commerces, got[2].nb_scolaire) == (None, 1)


def test_top_k_ties_keep_smaller_key(spark):
    from zonal.operators.ranking import top_k

    df = spark.createDataFrame([(3, 5), (1, 5), (2, 7), (4, 1)], "k int, n int")
    out = top_k(df, [F.desc("n"), F.asc("k")], 3).collect()
    assert [(r.rang, r.k) for r in out] == [(1, 2), (2, 1), (3, 3)]
