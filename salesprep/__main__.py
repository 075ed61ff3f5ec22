"""Run one job from the command line and write its result as Parquet.

    python -m salesprep <job> <folder> <output> [--master local[8]]
    python -m salesprep --list

``folder`` holds the landed tables (``retail_lines.parquet`` and so on);
the session's ``spark.checkpoint.dir`` must name a folder every executor can
reach.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "salesprep.plans.jobs",
    "salesprep.plans.corrections_jobs",
    "salesprep.plans.sketch_jobs",
    "salesprep.plans.cleaning_run",
    "salesprep.plans.incremental",
    "salesprep.plans.landing",
    "salesprep.streaming.jobs",
]


def available_jobs() -> dict:
    """Every public ``(spark, folder)`` job by name."""
    found = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod_name or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesprep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.folder and args.output) or args.job not in jobs:
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"salesprep-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
