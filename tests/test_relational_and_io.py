"""Generic table operators, readers and writers, on rows and files built by the test."""

import json

import pytest
from pyspark.sql import functions as F
from zonal.sources.files import scan_csv, scan_geojson
from zonal.sources.sinks import FolderStore, write_csv, write_documents, write_geojson_features, write_parquet
from zonal.functions.geometry import geometry_from_geojson


def test_csv_round_trip(spark, tmp_path):
    src = tmp_path / "in.csv"
    # a small semicolon file made up for the test: a quoted separator and a decimal comma
    src.write_text('code;name;value\n01234;"a; b";1,5\n75101;c;2\n', encoding="utf-8")
    df = scan_csv(spark, str(src), sep=";")
    assert [tuple(r) for r in df.collect()] == [("01234", "a; b", "1,5"), ("75101", "c", "2")]
    out = str(tmp_path / "out")
    write_csv(df.withColumn("geometry", F.lit("x")), out)
    back = scan_csv(spark, out)
    assert back.columns == ["code", "name", "value"] and back.count() == 2


def test_geojson_round_trip(spark, tmp_path):
    # two features made up for the test
    coll = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"c_ar": 1, "l_ar": "1er"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"c_ar": 2, "l_ar": None},
         "geometry": {"type": "Point", "coordinates": [2.5, 48.5]}},
    ]}
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps(coll))
    df = scan_geojson(spark, str(path), "c_ar int, l_ar string")
    rows = df.orderBy("c_ar").collect()
    assert rows[0].geometry.type == "Polygon" and rows[1].geometry.parts[0][0][0].x == 2.5
    out = str(tmp_path / "features")
    write_geojson_features(df, out)
    again = scan_geojson(spark, out, "c_ar int, l_ar string", one_per_line=True).orderBy("c_ar").collect()
    assert [(r.c_ar, r.l_ar, r.geometry) for r in again] == [(r.c_ar, r.l_ar, r.geometry) for r in rows]
    first = json.loads(spark.read.text(out).first().value)
    assert first["type"] == "Feature" and "l_ar" in first["properties"]


def test_documents_need_unique_keys(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(ValueError):
        write_documents(df, str(tmp_path / "docs"), "k")
    write_documents(df.where("v = 'a'"), str(tmp_path / "docs"), "k")
    assert spark.read.json(str(tmp_path / "docs")).count() == 1


def test_folder_store_and_parquet(spark, tmp_path):
    df = spark.createDataFrame([(1, '{"type":"Point","coordinates":[1,2]}')], "k int, g string").select(
        "k", geometry_from_geojson("g").alias("geometry"))
    store = FolderStore(str(tmp_path / "serving"))
    store.replace("t", df)
    back = store.read(spark, "t").first()
    assert json.loads(back.geometry) == {"type": "Point", "coordinates": [1.0, 2.0]} and back.srid == 4326
    write_parquet(df, str(tmp_path / "p"))
    write_parquet(df, str(tmp_path / "p"))  # replaces
    assert spark.read.parquet(str(tmp_path / "p")).count() == 1
