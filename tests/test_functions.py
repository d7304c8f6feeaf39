"""Column functions: parsing of messy text, rounding rules, reprojection."""

import math

import pytest

from zonal.functions.columns import column_slug, decimal_comma_number, first_int, lat_lon, plain_number, row_mean
from zonal.functions.geometry import (
    geometry_from_geojson,
    geometry_to_geojson,
    lambert93_to_wgs84,
    make_point,
)
from zonal.functions.rounding import round_half_away, round_half_even, round_half_up


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_first_int(spark):
    df = one_col(spark, ["Paris 11e", "11", "BOIS", None, "PARIS 1ER ARRDT", "75011", "11ème arrondissement"])
    got = [r[0] for r in df.select(first_int("v")).collect()]
    assert got == [11, 11, None, None, 1, 75011, 11]


def test_decimal_comma_number(spark):
    df = one_col(spark, [" 2,35", "ns", "nan", "1d", "", None, "nd", "s", " 79,9 ", "-0,5", "1e3"])
    got = [r[0] for r in df.select(decimal_comma_number("v")).collect()]
    assert got == [2.35, None, None, None, None, None, None, None, 79.9, -0.5, None]


def test_lat_lon_split(spark):
    # junk positions below are made up for the test
    df = one_col(spark, ["48.85, 2.35", "N/A", "", "48,85, 2,35", "48.85; 2.35", "0, 0", None, " 48.1 ,2.2 "])
    got = [tuple(r) for r in df.select(*lat_lon("v")).collect()]
    assert got == [(48.85, 2.35), (None, None), (None, None), (48.0, 85.0), (None, None), (0.0, 0.0),
                   (None, None), (48.1, 2.2)]


def test_plain_number_rejects_words(spark):
    df = one_col(spark, ["12", "12.5", ".5", "5.", "NA", "nan", "inf", "1,2"])
    assert [r[0] for r in df.select(plain_number("v")).collect()] == [12.0, 12.5, 0.5, 5.0, None, None, None, None]


def test_rounding_rules(spark):
    df = one_col(spark, [0.545, 0.575, 2.5, -2.5, 18.85, 22.525, 2.675, None], "v double")
    rows = df.select(
        round_half_even("v", 2).alias("e2"), round_half_even("v", 0).alias("e0"), round_half_even("v", 1).alias("e1"),
        round_half_away("v", 0).alias("a0"), round_half_away("v", 2).alias("a2"),
        round_half_up("v", 0).alias("u0"),
    ).collect()
    # numpy's rule on the double product
    assert [r.e2 for r in rows[:2]] == [0.55, 0.57]
    assert [r.e0 for r in rows[2:4]] == [2.0, -2.0]
    assert rows[4].e1 == 18.8
    # SQL numeric rule on the decimal text of the double
    assert [r.a0 for r in rows[2:4]] == [3.0, -3.0]
    assert rows[5].a2 == 22.53 and rows[6].a2 == 2.68
    # ties towards plus infinity
    assert [r.u0 for r in rows[2:4]] == [3.0, -2.0]
    assert rows[7].e2 is None and rows[7].a0 is None and rows[7].u0 is None


def test_row_mean(spark):
    df = spark.createDataFrame([(60.0, None, 70.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean(["a", "b", "c"])).collect()] == [65.0, None]


def test_column_slug(spark):
    df = one_col(spark, ["Coups et blessures volontaires", "Usage de stupéfiants", "  Vols (sans violence) "])
    assert [r[0] for r in df.select(column_slug("v")).collect()] == [
        "coups_et_blessures_volontaires", "usage_de_stupefiants", "vols_sans_violence"]


def _lambert_inverse_exact(x, y):
    """Iterative inverse of Lambert-93, the textbook fixed point on the isometric latitude."""
    a, f = 6378137.0, 1 / 298.257222101
    e = math.sqrt(2 * f - f * f)

    def m(p):
        return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

    def t(p):
        return math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)

    p1, p2, p0 = math.radians(44), math.radians(49), math.radians(46.5)
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = a * big_f * t(p0) ** n
    dx, dy = x - 700000.0, rho0 - (y - 6600000.0)
    rho = math.hypot(dx, dy)
    tt = (rho / (a * big_f)) ** (1 / n)
    lon = math.radians(3) + math.atan2(dx, dy) / n
    lat = math.pi / 2 - 2 * math.atan(tt)
    for _ in range(100):
        es = e * math.sin(lat)
        lat = math.pi / 2 - 2 * math.atan(tt * ((1 - es) / (1 + es)) ** (e / 2))
    return math.degrees(lon), math.degrees(lat)


def test_lambert93_to_wgs84(spark):
    pts = [(700000.0, 6600000.0), (652000.0, 6862000.0), (645840.1, 6866810.5), (1000000.0, 7100000.0),
           (200000.0, 6100000.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = df.select(*lambert93_to_wgs84("x", "y")).collect()
    assert abs(got[0][0] - 3.0) < 1e-9 and abs(got[0][1] - 46.5) < 1e-9
    assert abs(got[1][0] - 2.345812) < 1e-6 and abs(got[1][1] - 48.856248) < 1e-6
    for (x, y), (lon, lat) in zip(pts, got):
        elon, elat = _lambert_inverse_exact(x, y)
        assert abs(lon - elon) < 1e-8 and abs(lat - elat) < 1e-8


@pytest.mark.parametrize("text", [
    '{"type":"Point","coordinates":[2.3,48.8]}',
    '{"type":"LineString","coordinates":[[2.3,48.8],[2.4,48.9]]}',
    '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]],[[0.2,0.1],[0.3,0.1],[0.3,0.2],[0.2,0.1]]]}',
    '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}',
    '{"type":"MultiLineString","coordinates":[[[0,0],[1,1]],[[2,2],[3,3]]]}',
])
def test_geojson_round_trip(spark, text):
    import json

    df = one_col(spark, [text])
    out = df.select(geometry_to_geojson(geometry_from_geojson("v")).alias("g")).first().g
    assert json.loads(out) == json.loads(text)


def test_geojson_junk_is_null(spark):
    # broken geometry text made up for the test
    df = one_col(spark, ['{"type":"Polygon","coordinates":[[', "", None, '{"type":"Circle"}'])
    assert [r[0] for r in df.select(geometry_from_geojson("v")).collect()] == [None, None, None, None]


def test_make_point(spark):
    df = spark.createDataFrame([(2.3, 48.8), (None, 48.8)], "x double, y double")
    pts = df.select(make_point("x", "y").alias("p")).collect()
    assert pts[0].p.parts[0][0][0].x == 2.3 and pts[1].p is None
