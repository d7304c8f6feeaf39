"""Command line: run one job over a data folder and print or store its result.

    python -m zonal zone_summary /data/city/raw
    python -m zonal full_refresh /data/city/raw --checkpoint-dir /shared/checkpoints
    python -m zonal price_evolution /data/city/raw --output /shared/out/price_evolution
"""

from __future__ import annotations

import argparse
import inspect

from zonal import jobs
from zonal.session import build_session


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonal", description="Run a zone analytics job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding one Parquet table per raw source")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored outputs and checkpoints")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
