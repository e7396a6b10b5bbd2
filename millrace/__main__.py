"""Command line: run one job over a folder of tables and store its result.

    spark-submit --py-files millrace.zip millrace/__main__.py list
    spark-submit --py-files millrace.zip millrace/__main__.py run count_labels /data/tables /data/out/labels

``run`` writes the job's result as Parquet into a new folder (it refuses an existing one).
Jobs keep their own working files under ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from millrace.plans import jobs


def available_jobs() -> dict[str, object]:
    """Job functions of :mod:`millrace.plans.jobs` that take ``(spark, tables)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        needs_more = any(p.default is inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "tables"] and not needs_more:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs ``list`` or ``run``; returns the exit code."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the tables as <name>.parquet")
    run.add_argument("output", help="new folder for the result (Parquet)")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'millrace list'")
    spark = SparkSession.builder.appName(f"millrace-{args.job}").getOrCreate()
    known[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
