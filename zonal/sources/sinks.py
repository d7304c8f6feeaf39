"""Writers for the published outputs: Parquet, CSV, GeoJSON features, documents, serving stores.

Every writer replaces what was at the target (``mode('overwrite')``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.geometry import geometry_to_geojson
from zonal.session import materialize


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, drop: Sequence[str] = ("geometry",)) -> None:
    """CSV with a header, without geometry columns."""
    df.drop(*[c for c in drop if c in df.columns]).write.mode("overwrite").option("header", True).csv(path)


def feature_column(df: DataFrame, geometry: str = "geometry", properties: Sequence[str] | None = None) -> Column:
    """GeoJSON ``Feature`` text of each row: the chosen columns as properties, nulls kept."""
    props = [c for c in (properties or df.columns) if c != geometry]
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(*[F.col(c) for c in props]).alias("properties"),
            F.parse_json(geometry_to_geojson(geometry)).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )


def write_geojson_features(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Newline-delimited GeoJSON: one Feature per line, readable as a stream of features."""
    df.select(feature_column(df, geometry).alias("value")).write.mode("overwrite").text(path)


def _collection_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of a feature collection, from the batches of its features."""
    yield pd.DataFrame({"value": ['{"type":"FeatureCollection","features":[']})
    first = True
    for batch in batches:
        lines = "," + batch["value"]
        if first and len(lines):
            lines.iloc[0], first = lines.iloc[0][1:], False
        yield lines.to_frame()
    yield pd.DataFrame({"value": ["]}"]})


def write_feature_collection(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """One standard GeoJSON document: a feature collection in a single file inside the folder ``path``.

    The features are made in parallel and stored first. One task then copies them into
    the document, a line each, as they come: it holds a batch of them at a time.
    """
    features = materialize(df.select(feature_column(df, geometry).alias("value")))
    features.coalesce(1).mapInPandas(_collection_lines, "value string").write.mode("overwrite").text(path)


def check_unique(df: DataFrame, key: str) -> None:
    """Fail when a key value occurs twice (the check aggregates; it collects at most one row)."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{key} is not unique: {dup[0][key]!r} occurs {dup[0]['count']} times")


def write_documents(df: DataFrame, path: str, key: str) -> None:
    """Nested documents as JSON lines, after checking that ``key`` is unique."""
    check_unique(df, key)
    df.write.mode("overwrite").json(path)


def with_geometry_text(df: DataFrame, geometry: str = "geometry", srid: int = 4326) -> DataFrame:
    """Geometry as GeoJSON text plus its SRID, the form SQL stores load into a geometry column."""
    if geometry not in df.columns:
        return df
    return df.withColumn(geometry, geometry_to_geojson(geometry)).withColumn("srid", F.lit(srid))


class FolderStore:
    """Serving store kept as one Parquet table per name under a folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def replace(self, name: str, df: DataFrame) -> str:
        target = self.table_path(name)
        with_geometry_text(df).write.mode("overwrite").parquet(target)
        return target

    def read(self, spark, name: str) -> DataFrame:
        return spark.read.parquet(self.table_path(name))


class JdbcStore:
    """Serving store behind JDBC (for example PostgreSQL); geometry is loaded as GeoJSON text."""

    def __init__(self, url: str, properties: dict[str, str] | None = None, num_partitions: int = 8):
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions

    def replace(self, name: str, df: DataFrame) -> str:
        (
            with_geometry_text(df)
            .write.mode("overwrite")
            .option("numPartitions", self.num_partitions)
            .jdbc(self.url, name, properties=self.properties)
        )
        return name

    def read(self, spark, name: str, partition_column: str | None = None, bounds: tuple[int, int] | None = None):
        if partition_column and bounds:
            return spark.read.jdbc(
                self.url, name, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                numPartitions=self.num_partitions, properties=self.properties,
            )
        return spark.read.jdbc(self.url, name, properties=self.properties)
