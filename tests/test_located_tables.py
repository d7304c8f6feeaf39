"""Located tables and district mobility against plain calculations over the raw rows."""

import json
import math

import duckdb
import pytest

from tests.test_functions import _lambert_inverse_exact
from tests.test_spatial import _district_rows, _strictly_inside
from zonal.plans.build import CityBuild


@pytest.fixture(scope="module")
def build(spark, sf0001):
    return CityBuild(spark, sf0001)


@pytest.fixture(scope="module")
def district_of(sf0001):
    districts = _district_rows(sf0001)

    def find(x, y):
        return next((a for a, rings in districts if x is not None and y is not None and _strictly_inside(rings, x, y)), None)

    return find


def _raw(data_dir, table, columns, where="true"):
    return duckdb.connect().execute(f"SELECT {columns} FROM '{data_dir}/{table}.parquet' WHERE {where}").fetchall()


def _assert_placed(got, expected):
    """Same rows, the last two values (coordinates) within 1e-8 degrees."""
    order = lambda r: (*map(str, r[:-2]), r[-2], r[-1])
    got, expected = sorted(map(tuple, got), key=order), sorted(expected, key=order)
    assert len(got) == len(expected) > 0
    for a, b in zip(got, expected):
        assert a[:-2] == b[:-2]
        assert all(math.isclose(p, q, rel_tol=0, abs_tol=1e-8) for p, q in zip(a[-2:], b[-2:]))


def test_facilities(build, sf0001, district_of):
    columns = "type_equipement, type_label, domaine, sous_domaine, code_commune, lambert_x, lambert_y"
    expected = []
    for *texts, x, y in _raw(sf0001, "facilities", columns, "code_commune LIKE '75%'"):
        if x is not None and y is not None:
            lon, lat = _lambert_inverse_exact(x, y)
            expected.append((*texts, district_of(lon, lat), lon, lat))
    _assert_placed(build.facilities.collect(), expected)


def test_practitioners(build, sf0001, district_of):
    columns = "nom_du_professionnel, profession, adresse, commune, code_insee, coordonnees"
    expected = []
    for *texts, position in _raw(sf0001, "practitioners", columns, "code_insee LIKE '75%'"):
        try:
            lat, lon = map(float, (position or "").split(",")[:2])
        except ValueError:
            continue
        expected.append((*texts, district_of(lon, lat), lat, lon))
    _assert_placed(build.health.collect(), expected)


def test_monuments(build, sf0001, district_of):
    names = ["Reference", "Denomination_de_l_edifice", "Adresse_forme_editoriale", "Nature_de_la_protection",
             "Typologie_de_la_protection", "Date_et_typologie_de_la_protection", "Siecle_de_la_campagne_principale_de_construction"]
    expected = []
    for record, text in _raw(sf0001, "opendata_records", "record_id, fields", "dataset = 'monuments'"):
        fields = json.loads(text)
        position = fields.get("coordonnees_au_format_WGS84")
        if fields.get("Departement_format_numerique") == "75" and position is not None:
            lat, lon = map(float, position.split(","))
            expected.append((record, *map(fields.get, names), district_of(lon, lat), lat, lon))
    _assert_placed(build.monuments.collect(), expected)


def test_mobility_counts(build, sf0001, district_of):
    count = {d: [None] * 4 for d in range(1, 21)}

    def add(district, column, n=1):
        if district in count:
            count[district][column] = (count[district][column] or 0) + n

    layer = lambda name: _raw(sf0001, "opendata_records", "fields, geometry", f"dataset = '{name}' AND geometry IS NOT NULL")
    for _, shape in layer("transit_stations"):
        add(district_of(*json.loads(shape)["coordinates"]), 0)
    for text, shape in layer("bike_stations"):
        fields, district = json.loads(text), district_of(*json.loads(shape)["coordinates"])
        if (fields["code_insee_commune"] or "").startswith("75"):
            add(district, 1)
            add(district, 2, int(fields["capacity"] or 0))
    for lane in build.cycle_lanes.select("arrondissement").collect():  # lanes have a brute-force test of their own
        add(lane.arrondissement, 3)
    assert {tuple(r) for r in build.gold_mobility.collect()} == {(d, *n) for d, n in count.items()}
