"""Run one job from the command line and store its result as Parquet.

    python -m hoopstack JOB RAW_FOLDER OUTPUT_FOLDER
    python -m hoopstack --list

RAW_FOLDER holds one ``<table>.parquet`` per raw table. The output folder
must not exist yet. Spark settings (master, ``spark.checkpoint.dir`` and so
on) come from the usual ``spark-submit`` options or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hoopstack import jobs


def available_jobs() -> dict:
    """Public functions of :mod:`hoopstack.jobs` taking (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hoopstack", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.raw_folder or not args.output_folder:
        parser.error("give a known JOB, RAW_FOLDER and OUTPUT_FOLDER (see --list)")
    spark = SparkSession.builder.appName(f"hoopstack-{args.job}").getOrCreate()
    known[args.job](spark, args.raw_folder).write.mode("errorifexists").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
