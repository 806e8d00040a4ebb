"""Command line: list the jobs, run one over a tables folder, or run the whole refresh.

    python -m lodgeflow list
    python -m lodgeflow run occupancy_rate_monthly --tables s3://bucket/source --out s3://bucket/out/occupancy
    python -m lodgeflow refresh --sources s3://bucket/source --warehouse s3://bucket/warehouse

The same module runs under ``spark-submit``; the session takes the cluster's
settings and adds the recommended ones (``lodgeflow.session``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import jobs, layers
from lodgeflow.session import build_session


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job in ``lodgeflow.plans.jobs`` that takes ``(spark, tables_dir)`` and perhaps options, by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the names of the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet source tables")
    run.add_argument("--out", required=True, help="Parquet folder for the result")
    run.add_argument(
        "--mode",
        default="errorifexists",
        choices=["errorifexists", "overwrite", "append"],
        help="what to do when --out already holds data (default: stop with an error)",
    )
    run.add_argument("--role", help="role whose rows a job extracts")
    run.add_argument(
        "--load-time", type=dt.datetime.fromisoformat, help="time stamped on admitted rows, as 2025-02-01T00:00:00"
    )
    refresh = sub.add_parser("refresh", help="sources to raw, curated and metric layers, in order")
    refresh.add_argument("--sources", required=True, help="folder holding <name>.parquet source tables")
    refresh.add_argument("--warehouse", required=True, help="root folder of the raw, curated and metric layers")
    for p in (run, refresh):
        p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(found)))
        return 0
    if args.command == "run" and args.job not in found:
        print(f"unknown job {args.job!r}; see `python -m lodgeflow list`", file=sys.stderr)
        return 2
    options = {}
    if args.command == "run":
        for name, option in list(inspect.signature(found[args.job]).parameters.items())[2:]:
            value = getattr(args, name, None)
            if value is not None:
                options[name] = value
            elif option.default is option.empty:
                print(f"{args.job} needs --{name.replace('_', '-')}", file=sys.stderr)
                return 2
    session = spark or build_session(f"lodgeflow-{args.command}", args.master)
    if args.command == "run":
        found[args.job](session, args.tables, **options).write.mode(args.mode).parquet(args.out)
    else:
        report = layers.refresh_warehouse(session, layers.parquet_sources(session, args.sources), args.warehouse)
        for row in report.collect():
            print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
