"""Command line: run an export job, or show a job's result.

    python -m logweave list
    python -m logweave export <name> --tables DIR --out DIR
    python -m logweave show <job> --tables DIR [--rows N]

The Spark session comes from the environment (``spark-submit`` settings or a
local session); set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logweave.plans import delivery, exports, history, messages, parsing, reports, scripts, sources

JOB_MODULES = [parsing, messages, delivery, sources, reports, history, scripts]


def _jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _exports() -> dict:
    return {
        name.removeprefix("export_"): fn
        for name, fn in inspect.getmembers(exports, inspect.isfunction)
        if name.startswith("export_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list jobs and exports")
    run = sub.add_parser("export", help="run an export job")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    show = sub.add_parser("show", help="print the first rows of a job's result")
    show.add_argument("name")
    show.add_argument("--tables", required=True)
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("jobs:    " + " ".join(sorted(_jobs())))
        print("exports: " + " ".join(sorted(_exports())))
        return 0

    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"logweave {args.command} {args.name}")
    if not SparkConf().contains("spark.master"):
        # Plain ``python -m logweave``: run on this machine.
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "export":
        _exports()[args.name](spark, args.tables, args.out)
    else:
        _jobs()[args.name](spark, args.tables).show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
