"""Run a job from the command line.

    python -m tunedeck JOB [INPUT_FOLDER] [--database NAME] [--logs PREFIX] [--songs PREFIX] [--output PATH] [--show N]

JOB is a function of ``tunedeck.jobs`` or ``tunedeck.steps``. With ``--output``
the result is written as Parquet to PATH (which must not exist yet); otherwise
the first N rows are shown. Load jobs write into the database NAME of the
session's catalog, which is created if missing; without it they use a new one.
Questions over the star read the tables of that database and need no input
folder. ``--logs`` and ``--songs`` select raw files by path prefix. Use ``--list``
to see the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tunedeck import jobs, steps
from tunedeck.plans.versions import VersionedWarehouse


def available() -> dict:
    found = {}
    for module in (steps, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tunedeck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--database", help="database that a load job writes into, or that a question reads")
    parser.add_argument("--logs", help="path prefix of the log files, such as log_data/2018/11/")
    parser.add_argument("--songs", help="path prefix of the catalogue files")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = table[args.job]
    options = {name: value for name in ("logs", "songs") if (value := getattr(args, name)) is not None}
    taken = inspect.signature(job).parameters
    for name in [*options, *["warehouse"] * bool(args.database)]:
        if name not in taken:
            parser.error(f"{args.job} takes no {name}")
    if not args.input and not (args.database and "None" in str(taken["folder"].annotation)):
        parser.error(f"{args.job} needs an input folder")
    spark = SparkSession.builder.appName(f"tunedeck {args.job}").getOrCreate()
    if args.database:
        options["warehouse"] = VersionedWarehouse(spark, database=args.database)
    result = job(spark, args.input, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
