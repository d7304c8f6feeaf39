"""Polygon shapefiles (``.shp`` + ``.shx`` + ``.dbf``) as a partitioned Spark data source.

Each partition is a range of record numbers: an executor reads the record
offsets of its range from the ``.shx`` index, decodes those polygon records
from the ``.shp`` file and the matching fixed-width rows of the ``.dbf`` table,
so a large shapefile is decoded by many tasks and never passes through the
driver. Only polygon records (and null shapes) are supported, with text
attributes. Clockwise rings are shells; the others are holes of the shell
before them.

Usage::

    register_shapefile_source(spark)
    blocks = spark.read.format("shapefile").option("srid", 2154).load("/data/contours_iris.shp")

The package must be importable on the executors (ship it with ``--py-files``).
"""

from __future__ import annotations

import struct

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from zonal.functions.geometry import GEOMETRY_DDL

RECORDS_PER_PARTITION = 2000


def _open(path: str):
    """Open a file by local path or by the address of a shared store."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _encoding(base: str) -> str:
    """Text encoding named by the optional ``.cpg`` file."""
    try:
        with _open(base + ".cpg") as f:
            return f.read().decode("ascii").strip() or "latin-1"
    except FileNotFoundError:
        return "latin-1"


def _dbf_fields(path: str) -> tuple[list[tuple[str, int]], int, int, int]:
    """Field names and widths, header length, record length and record count of a ``.dbf`` file."""
    with _open(path) as f:
        head = f.read(32)
        n_records = struct.unpack("<I", head[4:8])[0]
        header_len, record_len = struct.unpack("<HH", head[8:12])
        fields = []
        while True:
            desc = f.read(32)
            if not desc or desc[0] == 0x0D:
                break
            name = desc[:11].split(b"\x00")[0].decode("latin-1")
            fields.append((name, desc[16]))
    return fields, header_len, record_len, n_records


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])) / 2.0


def _polygon(content: bytes, srid: int):
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == 0:
        return None
    if shape_type not in (5, 15, 25):
        raise ValueError(f"shape type {shape_type} is not a polygon")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    base = 44 + 4 * n_parts
    coords = struct.unpack(f"<{2 * n_points}d", content[base:base + 16 * n_points])
    points = [(coords[2 * i], coords[2 * i + 1]) for i in range(n_points)]
    parts: list[list[list[tuple[float, float]]]] = []
    for k, start in enumerate(starts):
        ring = points[start:(starts[k + 1] if k + 1 < n_parts else n_points)]
        if _signed_area(ring) <= 0 or not parts:  # clockwise: a new shell
            parts.append([ring])
        else:
            parts[-1].append(ring)
    return ("Polygon" if len(parts) == 1 else "MultiPolygon", srid, parts)


class _Range(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start, self.stop = start, stop


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, srid: int, per_partition: int):
        self.path, self.srid, self.per_partition = path, srid, per_partition
        base = path[:-4] if path.lower().endswith(".shp") else path
        self.shp, self.shx, self.dbf = base + ".shp", base + ".shx", base + ".dbf"
        self.encoding = _encoding(base)

    def partitions(self):
        with _open(self.shx) as f:
            file_words = struct.unpack(">i", f.read(28)[24:28])[0]
        n = (file_words * 2 - 100) // 8
        return [_Range(s, min(s + self.per_partition, n)) for s in range(0, n, self.per_partition)] or [_Range(0, 0)]

    def read(self, partition):
        fields, header_len, record_len, _ = _dbf_fields(self.dbf)
        with _open(self.shx) as shx, _open(self.shp) as shp, _open(self.dbf) as dbf:
            for i in range(partition.start, partition.stop):
                shx.seek(100 + 8 * i)
                offset, length = struct.unpack(">ii", shx.read(8))
                shp.seek(offset * 2 + 8)
                geometry = _polygon(shp.read(length * 2), self.srid)
                dbf.seek(header_len + i * record_len)
                raw = dbf.read(record_len)
                values, pos = [], 1
                for _, width in fields:
                    text = raw[pos:pos + width].decode(self.encoding).rstrip(" \x00")
                    values.append(text or None)
                    pos += width
                yield (*values, geometry)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile")``: attributes as text plus a ``geometry`` struct."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _path(self) -> str:
        return self.options.get("path") or self.options["paths"]

    def schema(self) -> str:
        base = self._path()
        base = base[:-4] if base.lower().endswith(".shp") else base
        fields, *_ = _dbf_fields(base + ".dbf")
        return ", ".join([*(f"`{name}` string" for name, _ in fields), f"geometry {GEOMETRY_DDL}"])

    def reader(self, schema):
        return ShapefileReader(
            self._path(), int(self.options.get("srid", 4326)),
            int(self.options.get("recordsPerPartition", RECORDS_PER_PARTITION)),
        )


def register_shapefile_source(spark) -> None:
    spark.dataSource.register(ShapefileDataSource)


def scan_shapefile(spark, path: str, srid: int = 2154, records_per_partition: int = RECORDS_PER_PARTITION):
    """Polygons and text attributes of a shapefile, decoded in parallel on the executors."""
    register_shapefile_source(spark)
    return (
        spark.read.format("shapefile").option("srid", srid)
        .option("recordsPerPartition", records_per_partition).load(path)
    )
