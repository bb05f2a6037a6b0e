"""Run one job and write its result: ``spark-submit canasta/run.py JOB DATA_DIR OUT_DIR``.

The session comes from ``spark-submit`` (cluster settings, shared
``spark.checkpoint.dir``); the result is written as Parquet to ``OUT_DIR``.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from canasta.plans import jobs
from canasta.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one canasta job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. platform_kpis")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not (args.data_dir and args.out_dir):
        parser.error("give DATA_DIR and OUT_DIR")
    builder = SparkSession.builder.appName(f"canasta-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
