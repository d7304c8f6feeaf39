"""The shapefile source reads back polygons and attributes written by the test."""

import json
import os
import struct

import duckdb

from zonal.functions.geometry import LAMBERT93, geometry_from_geojson
from zonal.sources.shapefile import scan_shapefile


def _write_shapefile(base, records, fields):
    """Minimal polygon shapefile writer: ``records`` are (attributes, rings) pairs."""
    contents = []
    for _, rings in records:
        pts = [p for r in rings for p in r]
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        starts, k = [], 0
        for r in rings:
            starts.append(k)
            k += len(r)
        body = struct.pack("<i4dii", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
        body += struct.pack(f"<{len(rings)}i", *starts)
        body += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        contents.append(body)
    header = lambda words: struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i4d4d", 1000, 5,
                                                                                       0, 0, 0, 0, 0, 0, 0, 0)
    shp_words = (100 + sum(8 + len(c) for c in contents)) // 2
    with open(base + ".shp", "wb") as shp, open(base + ".shx", "wb") as shx:
        shp.write(header(shp_words))
        shx.write(header((100 + 8 * len(contents)) // 2))
        offset = 50
        for i, c in enumerate(contents):
            shp.write(struct.pack(">2i", i + 1, len(c) // 2) + c)
            shx.write(struct.pack(">2i", offset, len(c) // 2))
            offset += 4 + len(c) // 2
    record_len = 1 + sum(w for _, w in fields)
    with open(base + ".dbf", "wb") as dbf:
        dbf.write(struct.pack("<B3BIHH20x", 3, 125, 1, 1, len(records), 32 + 32 * len(fields) + 1, record_len))
        for name, width in fields:
            dbf.write(struct.pack("<11sc4xB15x", name.encode(), b"C", width))
        dbf.write(b"\x0d")
        for attrs, _ in records:
            dbf.write(b" " + b"".join(str(a).encode("latin-1").ljust(w)[:w] for a, (_, w) in zip(attrs, fields)))
        dbf.write(b"\x1a")


def test_blocks_from_shapefile_equal_geojson(spark, sf0001, tmp_path):
    rows = duckdb.connect().execute(
        f"SELECT code_iris, nom_iris, insee_com, nom_com, geometry FROM '{sf0001}/blocks.parquet' ORDER BY 1"
    ).fetchall()
    records = [((c, n, i, m), [list(map(tuple, r)) for r in json.loads(g)["coordinates"]]) for c, n, i, m, g in rows]
    # a block with a hole, made up for the test: the hole runs counter-clockwise
    records.append((("999999999", "Trou", "75199", "Test"), [
        [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)],
        [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)],
    ]))
    base = os.path.join(str(tmp_path), "iris")
    _write_shapefile(base, records, [("CODE_IRIS", 9), ("NOM_IRIS", 40), ("INSEE_COM", 5), ("NOM_COM", 40)])
    df = scan_shapefile(spark, base + ".shp", srid=LAMBERT93, records_per_partition=100)
    assert df.rdd.getNumPartitions() == (len(records) + 99) // 100
    got = {r.CODE_IRIS: r for r in df.collect()}
    assert len(got) == len(records)
    expected = spark.createDataFrame([(c, g) for c, _, _, _, g in rows], "code string, g string").select(
        "code", geometry_from_geojson("g", srid=LAMBERT93).alias("geometry")).collect()
    for e in expected:
        assert got[e.code].geometry == e.geometry
        assert got[e.code].NOM_IRIS is not None
    hole = got["999999999"].geometry
    assert hole.type == "Polygon" and len(hole.parts[0]) == 2


def test_block_cleaning_accepts_shapefile_rows(spark, sf0001, tmp_path):
    from zonal.plans.silver import silver_blocks
    from zonal.sources.tables import read_table

    rows = duckdb.connect().execute(
        f"SELECT code_iris, nom_iris, insee_com, nom_com, geometry FROM '{sf0001}/blocks.parquet'"
    ).fetchall()
    records = [((c, n, i, m), [list(map(tuple, r)) for r in json.loads(g)["coordinates"]]) for c, n, i, m, g in rows]
    base = os.path.join(str(tmp_path), "iris")
    _write_shapefile(base, records, [("CODE_IRIS", 9), ("NOM_IRIS", 40), ("INSEE_COM", 5), ("NOM_COM", 40)])
    from_shp = silver_blocks(scan_shapefile(spark, base + ".shp", srid=LAMBERT93))
    from_text = silver_blocks(read_table(spark, sf0001, "blocks"))
    assert from_shp.columns == from_text.columns
    assert sorted(map(tuple, from_shp.collect())) == sorted(map(tuple, from_text.collect()))
