"""Run one job over a data folder and write its result as Parquet.

    spark-submit --py-files spindle.zip -m spindle down_year_labels /data/in /data/out/labels
    python -m spindle --list

Jobs are the ``*_job(spark, folder)`` functions of the analysis and streaming
modules, named without the suffix.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = (
    "spindle.plans.pitching",
    "spindle.plans.charges",
    "spindle.plans.charge_files",
    "spindle.plans.hospitals",
    "spindle.plans.rentals",
    "spindle.plans.availability",
    "spindle.streaming.jobs",
)


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                found[attr[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spindle", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not (args.folder and args.output):
        parser.error(f"give one of --list's jobs, an input folder and an output path (got {args.job!r})")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spindle {args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
