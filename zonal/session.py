"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "zonal", driver_memory: str = "8g"
) -> SparkSession:
    """Return a session configured for the library: UTC, ANSI, AQE with skew handling."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *names: str) -> str:
    """Folder under the cluster's shared checkpoint folder for tables a job writes.

    The root is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is set and Spark runs in local mode, a fresh folder in
    the system temporary directory is registered as the checkpoint folder; on a
    cluster an unset checkpoint folder is an error, because executors must share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="zonal-work-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    path = root.rstrip("/")
    for name in names:
        path = f"{path}/{name}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    Cuts the lineage of a small, expensive result (a zone table that several
    statistics read), so its plan runs once and survives lost executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def data_key(data_dir: str) -> str:
    """Folder-safe name for a data folder, to keep outputs of different inputs apart."""
    import hashlib
    import re

    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1])[:40]
    return f"{tail}-{hashlib.sha1(data_dir.encode()).hexdigest()[:10]}"
