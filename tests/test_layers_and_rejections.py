"""Map layer documents are valid GeoJSON with every row; rejected and kept raw rows add up."""

import itertools
import json
import os
from pathlib import Path

import pandas as pd
import pytest

from tests.conftest import data_root
from zonal.plans.build import CityBuild
from zonal.plans.map_layers import map_layers_export, read_features
from zonal.plans.rejections import rejected_rows
from zonal.sources.sinks import _collection_lines, write_feature_collection
from zonal.functions.geometry import make_point


def _document(path):
    (file,) = Path(path).glob("part-*")
    return json.loads(file.read_text(encoding="utf-8"))


def test_feature_collection_keeps_texts_nulls_and_repeated_rows(spark, tmp_path):
    rows = [('Café "L\'Été"\nbar', 1.5, 2.5), (None, None, None), ("a", 1.0, 2.0), ("a", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "nom string, x double, y double").withColumn("geometry", make_point("x", "y"))
    for some, n in ((df, 4), (df.where("false"), 0)):
        write_feature_collection(some, f"{tmp_path}/layer")  # replaces the document before
        document = _document(f"{tmp_path}/layer")
        assert document["type"] == "FeatureCollection" and len(document["features"]) == n
        assert read_features(spark, f"{tmp_path}/layer").count() == n
        if n:
            got = [(f["properties"]["nom"], f["geometry"] and tuple(f["geometry"]["coordinates"])) for f in document["features"]]
            assert sorted(got, key=str) == sorted([(a, None if x is None else (x, y)) for a, x, y in rows], key=str)


def test_document_is_written_as_its_features_come():
    endless = (pd.DataFrame({"value": [f'{{"n":{i}}}'] * (i % 2)}, dtype=object) for i in itertools.count())  # no task could hold them all
    lines = itertools.chain.from_iterable(batch["value"] for batch in _collection_lines(endless))
    assert list(itertools.islice(lines, 3)) == ['{"type":"FeatureCollection","features":[', '{"n":1}', ',{"n":3}']


def test_report_describes_the_written_layers(spark, sf0001, tmp_path):
    report = map_layers_export(spark, sf0001, str(tmp_path)).collect()
    build = CityBuild(spark, sf0001)
    assert len(report) == 10

    def points(c):
        return [c] if isinstance(c[0], (int, float)) else [p for part in c for p in points(part)]

    for r in report:
        features = _document(f"{tmp_path}/export/layers/{r.couche}")["features"]
        table = build.gold_zones if r.couche == "gold_zones" else build.silver(r.couche.removeprefix("silver_"))
        assert len(features) == r.nb_objets == table.count()
        assert set(table.columns) - {"geometry"} == set(features[0]["properties"])
        shapes = [f["geometry"] for f in features]
        assert r.nb_sans_geometrie == shapes.count(None)
        xy = [p for g in shapes if g for p in points(g["coordinates"])]
        extent = (min(p[0] for p in xy), min(p[1] for p in xy), max(p[0] for p in xy), max(p[1] for p in xy))
        assert (r.lon_min, r.lat_min, r.lon_max, r.lat_max) == pytest.approx(extent, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_and_kept_rows_add_up(spark, tmp_path, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such copy of the tables")
    build, report = CityBuild(spark, data_dir), rejected_rows(spark, data_dir, str(tmp_path)).collect()
    assert len(report) == 11
    for r in report:
        assert r.nb_gardees == build.silver(r.table_silver.removeprefix("silver_")).count(), r
        stored = spark.read.parquet(f"{tmp_path}/rejected/{r.table_silver}")
        assert r.nb_rejetees == stored.count() == r.nb_lues - r.nb_gardees
        assert r.part_rejetee == (r.nb_rejetees / r.nb_lues if r.nb_lues else None)
        assert stored.where("motif is null or table_silver <> '%s'" % r.table_silver).isEmpty()
