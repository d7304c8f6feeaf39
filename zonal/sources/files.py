"""Readers for the source formats: delimited text, GeoJSON and JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonal.functions.geometry import geometry_from_geojson


def scan_csv(spark: SparkSession, path: str, sep: str = ",", columns: Sequence[str] | None = None,
             multiline: bool = False, schema: StructType | str | None = None) -> DataFrame:
    """A headed delimited file, read with ``schema`` or else as text (codes keep their leading zeros).

    A ``.gz`` suffix is read as gzip. ``columns`` selects a subset by name. A header that differs from the
    schema is an error. ``multiline`` lets quoted values hold line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("escape", '"')
        .option("multiLine", multiline).option("inferSchema", False)
    )
    df = (reader.schema(schema).option("enforceSchema", False) if schema else reader).csv(path)
    return df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df


def scan_geojson(spark: SparkSession, path: str, properties: Sequence[str] | str, one_per_line: bool = False,
                 srid: int = 4326) -> DataFrame:
    """One row per feature: the chosen properties (as text) plus the parsed geometry.

    ``properties`` is a list of names or a DDL string with their types. With
    ``one_per_line`` every line is a Feature, which splits across tasks; a
    single FeatureCollection file is read whole by one task.
    """
    ddl = properties if isinstance(properties, str) else ", ".join(f"`{p}` string" for p in properties)
    if one_per_line:
        raw = spark.read.text(path).select(F.col("value").alias("_feature"))
    else:
        raw = (
            spark.read.option("multiLine", True).schema("features array<string>").json(path)
            .select(F.explode("features").alias("_feature"))
        )
    props = F.from_json(F.get_json_object("_feature", "$.properties"), ddl)
    return raw.select(
        props.alias("_p"), geometry_from_geojson(F.get_json_object("_feature", "$.geometry"), srid).alias("geometry")
    ).select("_p.*", "geometry")


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 8) -> DataFrame:
    """A table of a SQL store; with a numeric partition column it is read by several tasks."""
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
