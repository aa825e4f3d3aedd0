"""Command line: run one query or job on a dataset folder.

    python -m castlake list
    python -m castlake run channel_overview --data /data/platform --show 20
    python -m castlake run validate_tables --data /data/platform --out /data/reports/findings

``run`` looks the name up among the ready-to-run reports, jobs, dataset
generators and streaming catch-up runs, and either shows the first rows or
writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from castlake.plans import datasets, jobs, reports
from castlake.streaming import floods, live_counts


def runnable() -> dict:
    """Name -> function of (spark, root), gathered from the modules that hold them."""
    found = {}
    sources = ((reports, "", ""), (datasets, "", ""), (jobs, "run_", ""), (live_counts, "run_", "stream_"), (floods, "run_", "stream_"))
    for module, prefix, label in sources:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or not name.startswith(prefix):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[label + name[len(prefix):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="castlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries and jobs that can be run")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet for the eight tables")
    run.add_argument("--out", help="write the full result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    names = runnable()
    if args.command == "list":
        print("\n".join(sorted(names)))
        return 0
    if args.name not in names:
        parser.error(f"unknown query {args.name!r}; see 'python -m castlake list'")
    spark = SparkSession.builder.appName(f"castlake {args.name}").getOrCreate()
    result = names[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
