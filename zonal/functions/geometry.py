"""Geometry as a plain Spark struct, GeoJSON conversion and Lambert-93 reprojection.

One representation serves points, lines and polygons::

    struct<type: string, srid: int,
           parts: array<array<array<struct<x: double, y: double>>>>>

nested part -> ring or path -> vertex. A point is 1x1x1, a line is one part with
one path, a polygon is one part with its shell first and its holes after, and
the ``Multi*`` types have several parts. ``x`` is longitude (or easting).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOMETRY_DDL = (
    "struct<type:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"
)

WGS84 = 4326
LAMBERT93 = 2154


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _vertex(v: Column) -> Column:
    return F.named_struct(F.lit("x"), F.get(v, 0).cast("double"), F.lit("y"), F.get(v, 1).cast("double"))


_DEPTH = {"Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3, "MultiLineString": 3, "MultiPolygon": 4}


def _parts_of(t: Column, d1: Column, d2: Column, d3: Column, d4: Column) -> Column:
    return (
        F.when(t == "Point", F.array(F.array(F.array(_vertex(d1)))))
        .when(t == "LineString", F.array(F.array(F.transform(d2, _vertex))))
        .when(t == "MultiPoint", F.transform(d2, lambda p: F.array(F.array(_vertex(p)))))
        .when(t == "Polygon", F.array(F.transform(d3, lambda r: F.transform(r, _vertex))))
        .when(t == "MultiLineString", F.transform(d3, lambda l: F.array(F.transform(l, _vertex))))
        .when(
            t == "MultiPolygon",
            F.transform(d4, lambda poly: F.transform(poly, lambda r: F.transform(r, _vertex))),
        )
    )


def geometry_from_geojson(col: Column | str, srid: int = WGS84, expected: str | None = None) -> Column:
    """Parse GeoJSON geometry text into the geometry struct; junk or NULL gives NULL.

    With ``expected`` (the geometry type a layer is published with) the text is
    read once with that type's fixed schema, and only rows of another type take
    the general path. The general path parses the text once into a variant and
    reads the coordinates with the nesting depth that the type implies.
    """
    general = _geometry_from_variant(col, srid)
    if expected is None:
        return general
    depth = _DEPTH[expected]
    ddl = "array<" * depth + "double" + ">" * depth
    fast = F.from_json(_c(col), f"type string, coordinates {ddl}")
    coords = fast["coordinates"]
    nulls = [F.lit(None).cast("array<" * k + "double" + ">" * k) for k in range(1, 5)]
    nulls[depth - 1] = coords
    parts = _parts_of(F.lit(expected), *nulls)
    typed = F.struct(F.lit(expected).alias("type"), F.lit(srid).alias("srid"), parts.alias("parts"))
    return F.when((fast["type"] == expected) & coords.isNotNull(), typed).otherwise(general)


def _geometry_from_variant(col: Column | str, srid: int) -> Column:
    v = F.try_parse_json(_c(col))
    t = F.try_variant_get(v, "$.type", "string")

    def coords(ddl: str) -> Column:
        return F.try_variant_get(v, "$.coordinates", ddl)

    d1, d2 = coords("array<double>"), coords("array<array<double>>")
    d3, d4 = coords("array<array<array<double>>>"), coords("array<array<array<array<double>>>>")
    parts = _parts_of(t, d1, d2, d3, d4)
    return F.when(parts.isNotNull(), F.struct(t.alias("type"), F.lit(srid).alias("srid"), parts.alias("parts")))


def make_point(x: Column | str, y: Column | str, srid: int = WGS84) -> Column:
    """Point geometry from two coordinate columns (x = longitude); NULL if either is NULL."""
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    vertex = F.struct(xc.alias("x"), yc.alias("y"))
    return F.when(
        xc.isNotNull() & yc.isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.lit(srid).alias("srid"), F.array(F.array(F.array(vertex))).alias("parts")),
    )


def _xy(v: Column) -> Column:
    return F.array(v["x"], v["y"])


def geometry_to_geojson(col: Column | str) -> Column:
    """GeoJSON geometry text of the struct, longitude first."""
    g = _c(col)
    t, parts = g["type"], g["parts"]

    def text(coords: Column) -> Column:
        return F.to_json(F.struct(t.alias("type"), coords.alias("coordinates")))

    def path(p: Column) -> Column:
        return F.transform(p, _xy)

    return (
        F.when(t == "Point", text(_xy(parts[0][0][0])))
        .when(t == "LineString", text(path(parts[0][0])))
        .when(t == "MultiPoint", text(F.transform(parts, lambda p: _xy(p[0][0]))))
        .when(t == "Polygon", text(F.transform(parts[0], path)))
        .when(t == "MultiLineString", text(F.transform(parts, lambda p: path(p[0]))))
        .when(t == "MultiPolygon", text(F.transform(parts, lambda p: F.transform(p, path))))
    )


def point_x(col: Column | str) -> Column:
    return _c(col)["parts"][0][0][0]["x"]


def point_y(col: Column | str) -> Column:
    return _c(col)["parts"][0][0][0]["y"]


# --- Lambert-93 (EPSG:2154) to WGS84 --------------------------------------------
# Lambert conformal conic with two standard parallels on the GRS80 ellipsoid.
# Defining parameters of the projection:
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
LAMBERT93_PARALLELS = (44.0, 49.0)
LAMBERT93_ORIGIN = (3.0, 46.5)  # longitude, latitude of the false origin
LAMBERT93_FALSE_ORIGIN = (700000.0, 6600000.0)


def _lambert_constants() -> dict[str, float]:
    e = math.sqrt(2 * GRS80_F - GRS80_F**2)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    p1, p2 = (math.radians(p) for p in LAMBERT93_PARALLELS)
    p0 = math.radians(LAMBERT93_ORIGIN[1])
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return {
        "e": e,
        "n": n,
        "c": GRS80_A * big_f,
        "x0": LAMBERT93_FALSE_ORIGIN[0],
        "ys": LAMBERT93_FALSE_ORIGIN[1] + rho0,
        "lon0": math.radians(LAMBERT93_ORIGIN[0]),
    }


_LCC = _lambert_constants()


def _latitude_series(e: float) -> tuple[float, float, float, float]:
    """Coefficients of the series from conformal to geodetic latitude (Snyder 3-5)."""
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    return (
        e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
        7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
        7 * e6 / 120 + 81 * e8 / 1120,
        4279 * e8 / 161280,
    )


def lambert93_to_wgs84(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of Lambert-93 easting and northing (metres).

    Inverse conformal conic, with the geodetic latitude from the closed series
    in the conformal latitude, which is accurate to about 1e-10 degrees and
    keeps the expression small enough for code generation.
    """
    k = _LCC
    dx = _c(x).cast("double") - F.lit(k["x0"])
    dy = F.lit(k["ys"]) - _c(y).cast("double")
    r = F.hypot(dx, dy)
    lon = F.lit(k["lon0"]) + F.atan2(dx, dy) / F.lit(k["n"])
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(F.pow(r / F.lit(k["c"]), F.lit(1.0 / k["n"])))
    a2, a4, a6, a8 = _latitude_series(k["e"])
    lat = (
        chi
        + F.lit(a2) * F.sin(F.lit(2.0) * chi)
        + F.lit(a4) * F.sin(F.lit(4.0) * chi)
        + F.lit(a6) * F.sin(F.lit(6.0) * chi)
        + F.lit(a8) * F.sin(F.lit(8.0) * chi)
    )
    return F.degrees(lon), F.degrees(lat)


def reproject_to_wgs84(col: Column | str) -> Column:
    """Convert every vertex of a Lambert-93 geometry to WGS84; WGS84 input is returned as is."""
    g = _c(col)

    def vertex(v: Column) -> Column:
        lon, lat = lambert93_to_wgs84(v["x"], v["y"])
        return F.named_struct(F.lit("x"), lon, F.lit("y"), lat)

    converted = F.struct(
        g["type"].alias("type"),
        F.lit(WGS84).alias("srid"),
        F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vertex))).alias("parts"),
    )
    return F.when(g["srid"] == F.lit(LAMBERT93), converted).otherwise(g)
