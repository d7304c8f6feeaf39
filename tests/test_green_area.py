"""Shared areas of polygons against counted grid points, and green area inside the districts."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal import jobs
from zonal.functions.geometry import geometry_from_geojson
from zonal.sources.tables import RawTables


def star(draw, x, y, corners=9, size=1.0):
    """A closed ring around a point; most are not convex."""
    ring = [(x + size * draw.uniform(0.3, 1) * math.cos(2 * math.pi * i / corners),
             y + size * draw.uniform(0.3, 1) * math.sin(2 * math.pi * i / corners)) for i in range(corners)]
    ring = ring if draw.random() < 0.5 else ring[::-1]
    return [*ring, ring[0]]


def inside(rings, px, py):
    """Even-odd rule for many points at once."""
    odd = np.zeros(px.shape, bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if y1 != y2:
                odd ^= ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    return odd


def polygons(spark, shapes, key):
    rows = [(i, json.dumps({"type": "Polygon", "coordinates": s})) for i, s in enumerate(shapes)]
    return spark.createDataFrame(rows, f"{key} int, text string").select(key, geometry_from_geojson("text").alias("geometry"))


def test_green_area_keeps_its_laws(spark, sf001):
    rows = {r.arrondissement: r for r in jobs.green_area_inside(spark, sf001).collect()}
    touched = {r.arrondissement: r.surface_verte_m2 or 0 for r in jobs.gold_green(spark, sf001).collect()}
    assert len(rows) == 20 and all(r.surface_verte_m2 <= touched[z] * (1 + 1e-9) + 0.1 for z, r in rows.items())
    surface = F.get_json_object("fields", "$.surface_totale_reelle").cast("double")
    total = RawTables(spark, sf001).layer("green_spaces").agg(F.sum(surface)).first()[0]
    given = sum(r.surface_verte_m2 for r in rows.values())
    assert 0.5 * total < given <= total * (1 + 1e-9) and given < sum(touched.values())
    assert all(r.part_verte == pytest.approx(r.surface_verte_m2 / s) for r, s in (
        (rows[z.c_ar], z.surface) for z in RawTables(spark, sf001).districts.collect()))
