"""Practitioners within reach against a comparison of all blocks with all practitioners."""

import json
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duckdb_rows
from zonal import jobs
from zonal.functions.geometry import lambert93_to_wgs84


def centroid(ring):
    (x0, y0), points = ring[0], np.array(ring) - ring[0]
    cross = points[:-1, 0] * points[1:, 1] - points[1:, 0] * points[:-1, 1]
    x, y = ((points[:-1] + points[1:]) * cross[:, None]).sum(axis=0) / (3 * cross.sum())
    return float(x0 + x), float(y0 + y)


def test_access_of_all_blocks(spark, sf001):
    _, shapes = duckdb_rows(sf001, "SELECT code_iris, geometry FROM blocks WHERE insee_com LIKE '75%'")
    centres = [(code, *centroid(json.loads(g)["coordinates"][0])) for code, g in shapes]
    lon, lat = lambert93_to_wgs84("x", "y")
    placed = spark.createDataFrame(centres, "code string, x double, y double").select("code", F.radians(lon), F.radians(lat)).toPandas().to_numpy()
    _, people = duckdb_rows(sf001, "SELECT DISTINCT iris, population FROM population WHERE annee = (SELECT max(annee) FROM population)")
    residents = np.array([dict(people).get(code) or 0.0 for code in placed[:, 0]])
    bx, by = placed[:, 1].astype(float), placed[:, 2].astype(float)
    offers = Counter((r.longitude, r.latitude, r.profession) for r in jobs.silver_health(spark, sf001).drop("geometry").distinct().collect()
                     if abs(r.latitude) <= 90 and abs(r.longitude) <= 180)
    access, left = defaultdict(lambda: np.zeros(len(placed))), Counter()
    for (x, y, profession), n in offers.items():
        x, y = np.radians([x, y])
        h = np.sin((by - y) / 2) ** 2 + np.cos(by) * np.cos(y) * np.sin((bx - x) / 2) ** 2
        reach = np.maximum(0, 1 - 2 * 6_371_000 * np.arcsin(np.sqrt(h)) / 1000)
        if (residents * reach).sum() > 0:
            access[profession] += 1000 * n * reach / (residents * reach).sum()
            left[profession] += n
    rows = jobs.health_access(spark, sf001).collect()
    assert_same_rows(rows, [(code, p, float(v)) for p, values in access.items() for code, v in zip(placed[:, 0], values)], rel=1e-5)
    count = dict(zip(placed[:, 0], residents))
    for profession, n in left.items():
        assert abs(sum(count[r.code_iris] * r.pros_pour_1000 / 1000 for r in rows if r.profession == profession) - n) < 1e-6 * n + 1e-9
