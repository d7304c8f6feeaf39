"""Grid spatial joins against hand-made shapes and a brute-force check over the tables."""

import json

import pytest

from zonal.functions.geometry import geometry_from_geojson
from zonal.operators.spatial import ZoneGrid
from zonal.plans.build import CityBuild

SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
    [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]],
]}
RIGHT_SQUARE = {"type": "Polygon", "coordinates": [[[10, 0], [20, 0], [20, 10], [10, 10], [10, 0]]]}
TRIANGLE = {"type": "Polygon", "coordinates": [[[0, 10], [20, 10], [10, 20], [0, 10]]]}


@pytest.fixture(scope="module")
def grid(spark):
    zones = spark.createDataFrame(
        [(1, json.dumps(SQUARE_WITH_HOLE)), (2, json.dumps(RIGHT_SQUARE)), (3, json.dumps(TRIANGLE))],
        "zone int, g string",
    ).select("zone", geometry_from_geojson("g").alias("geometry"))
    return ZoneGrid(zones, "zone", cell=3.0)


def test_points_strictly_inside(spark, grid):
    pts = [
        (1, 1.0, 1.0, 1),  # inside
        (2, 10.0, 5.0, None),  # on the shared edge
        (3, 10.0, 10.0, None),  # on a vertex
        (4, 5.0, 5.0, None),  # in the hole
        (5, 4.0, 5.0, None),  # on the hole's edge
        (6, 15.0, 5.0, 2),
        (7, 10.0, 15.0, 3),
        (8, 30.0, 30.0, None),  # outside everything
        (9, None, 5.0, None),  # no position
        (10, 5.0, 15.0, None),  # on the triangle's slanted edge
        (11, 9.999, 9.999, 1),
    ]
    df = spark.createDataFrame([p[:3] for p in pts], "id int, x double, y double")
    got = {r.id: r.zone for r in grid.locate_points(df, "x", "y", "zone", how="left").collect()}
    assert got == {p[0]: p[3] for p in pts}
    inner = {r.id for r in grid.locate_points(df, "x", "y", "zone", how="inner").collect()}
    assert inner == {p[0] for p in pts if p[3] is not None}


def test_features_touching_zones(spark, grid):
    feats = [
        (1, {"type": "Polygon", "coordinates": [[[8, 1], [12, 1], [12, 2], [8, 2], [8, 1]]]}, {1, 2}),
        (2, {"type": "Polygon", "coordinates": [[[-5, -5], [30, -5], [30, 30], [-5, 30], [-5, -5]]]}, {1, 2, 3}),
        (3, {"type": "LineString", "coordinates": [[-1, 2], [11, 2]]}, {1, 2}),
        (4, {"type": "LineString", "coordinates": [[4.5, 4.5], [5.5, 5.5]]}, set()),  # inside the hole
        (5, {"type": "LineString", "coordinates": [[20, 5], [25, 5]]}, {2}),  # touches an edge only
        (6, {"type": "LineString", "coordinates": [[1, 1], [2, 2]]}, {1}),
        (7, {"type": "Polygon", "coordinates": [[[4.2, 4.2], [5.8, 4.2], [5.8, 5.8], [4.2, 4.2]]]}, set()),
        (8, {"type": "LineString", "coordinates": [[40, 40], [41, 41]]}, set()),
        (9, None, set()),
    ]
    df = spark.createDataFrame(
        [(i, json.dumps(g) if g else None) for i, g, _ in feats], "fid int, g string"
    ).select("fid", geometry_from_geojson("g").alias("geometry"))
    rows = grid.join_intersecting(df, "fid", "geometry", "zone").collect()
    got = {}
    for r in rows:
        got.setdefault(r.fid, set())
        if r.zone is not None:
            got[r.fid].add(r.zone)
    assert got == {i: z for i, _, z in feats}
    # a feature touching nothing keeps exactly one row with no zone
    assert sum(1 for r in rows if r.fid == 8) == 1


def test_join_plans_without_cartesian_or_python(spark, grid):
    df = spark.createDataFrame([(1, 1.0, 1.0)], "id int, x double, y double")
    plan = grid.locate_points(df, "x", "y", "zone")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    assert "BroadcastHashJoin" in plan or "HashJoin" in plan or "SortMergeJoin" in plan


# --- brute force over the real tables -------------------------------------------------------
def _rings(geometry_text):
    return json.loads(geometry_text)["coordinates"]


def _orient(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _strictly_inside(rings, x, y):
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            o = _orient(ax, ay, bx, by, x, y)
            if o == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return False
            if (ay > y) != (by > y) and o != 0 and ((by > ay) == (o > 0)):
                crossings += 1
    return crossings % 2 == 1


def _touch(a, b):
    def sgn(v):
        return (v > 0) - (v < 0)

    (ax1, ay1), (ax2, ay2) = a
    (bx1, by1), (bx2, by2) = b
    o1, o2 = sgn(_orient(ax1, ay1, ax2, ay2, bx1, by1)), sgn(_orient(ax1, ay1, ax2, ay2, bx2, by2))
    o3, o4 = sgn(_orient(bx1, by1, bx2, by2, ax1, ay1)), sgn(_orient(bx1, by1, bx2, by2, ax2, ay2))
    if o1 == o2 == 0:
        return (min(ax1, ax2) <= max(bx1, bx2) and min(bx1, bx2) <= max(ax1, ax2)
                and min(ay1, ay2) <= max(by1, by2) and min(by1, by2) <= max(ay1, ay2))
    return o1 * o2 <= 0 and o3 * o4 <= 0


def _segments(rings):
    return [(tuple(p), tuple(q)) for ring in rings for p, q in zip(ring, ring[1:])]


def _district_rows(data_dir):
    import duckdb

    con = duckdb.connect()
    dist = con.execute(f"SELECT c_ar, geometry FROM '{data_dir}/districts.parquet'").fetchall()
    return [(a, _rings(g)) for a, g in dist]


def test_points_match_brute_force(spark, sf001):
    import duckdb

    districts = _district_rows(sf001)
    con = duckdb.connect()
    recs = con.execute(
        f"SELECT record_id, geometry FROM '{sf001}/opendata_records.parquet' "
        "WHERE dataset IN ('restaurants', 'transit_stations') AND geometry IS NOT NULL"
    ).fetchall()
    expected = {}
    for rid, g in recs:
        x, y = json.loads(g)["coordinates"]
        inside = [a for a, rings in districts if _strictly_inside(rings, x, y)]
        assert len(inside) <= 1
        if inside:
            expected[rid] = inside[0]
    b = CityBuild(spark, sf001)
    located = b.restaurants.select("record_id", "arrondissement").unionByName(
        b.transit_stations.select("record_id", "arrondissement"))
    got = {r.record_id: r.arrondissement for r in located.collect()}
    assert got == expected


@pytest.mark.parametrize("layer", ["green_spaces", "cycle_lanes"])
def test_intersections_match_brute_force(spark, sf001, layer):
    import duckdb

    districts = _district_rows(sf001)
    con = duckdb.connect()
    recs = con.execute(
        f"SELECT record_id, geometry FROM '{sf001}/opendata_records.parquet' WHERE dataset = '{layer}'"
    ).fetchall()
    expected = {}
    for rid, g in recs:
        hits = set()
        if g is not None:
            geo = json.loads(g)
            rings = geo["coordinates"] if geo["type"] == "Polygon" else [geo["coordinates"]]
            segs = _segments(rings)
            for a, zr in districts:
                zsegs = _segments(zr)
                if any(_touch(s, t) for s in segs for t in zsegs) or _strictly_inside(zr, *rings[0][0]) or (
                    geo["type"] == "Polygon" and _strictly_inside(rings, *zr[0][0])
                ):
                    hits.add(a)
        expected[rid] = hits
    table = CityBuild(spark, sf001).silver(layer)
    got = {}
    for r in table.select("record_id", "arrondissement").collect():
        got.setdefault(r.record_id, set())
        if r.arrondissement is not None:
            got[r.record_id].add(r.arrondissement)
    assert got == expected
    assert table.count() == sum(max(1, len(v)) for v in expected.values())


def test_large_zone_side_is_shuffled_not_broadcast(spark):
    zones = spark.createDataFrame(
        [(1, json.dumps(SQUARE_WITH_HOLE)), (2, json.dumps(RIGHT_SQUARE)), (3, json.dumps(TRIANGLE))],
        "zone int, g string",
    ).select("zone", geometry_from_geojson("g").alias("geometry"))
    small = ZoneGrid(zones, "zone", cell=3.0)
    big = ZoneGrid(zones, "zone", cell=3.0, broadcast_limit=0)  # measured size is over the limit
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(
        [(1, 1), (15, 5), (10, 15), (5, 5), (10, 5), (3, 9.5)])], "id int, x double, y double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.locate_points(pts, "x", "y", "zone")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "BroadcastNestedLoop" not in plan
        got = sorted((r.id, r.zone) for r in joined.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == sorted((r.id, r.zone) for r in small.locate_points(pts, "x", "y", "zone").collect())
