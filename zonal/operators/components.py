"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.llm.components import connected_components


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (``id``) with ``group``, the smallest id that a chain of ``links`` (``a``, ``b``) leads to.

    Links work both ways; a node without any is a group of its own.
    """
    roots = connected_components(links)
    return nodes.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("group"))
