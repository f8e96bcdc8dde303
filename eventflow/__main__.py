"""Command-line runner: ``python -m eventflow list`` or ``python -m eventflow run JOB DATA_DIR OUT``.

``run`` executes one job over a folder of ``<table>.parquet`` inputs and
writes its result to OUT as a new committed run (or, with ``--format csv``,
as CSV files), using the session that ``spark-submit`` or the environment
provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import eventflow.plans as plans


def jobs() -> dict:
    """Every job in ``eventflow.plans``: public functions whose parameters start with (spark, data_dir)."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"eventflow.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m eventflow list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from eventflow.sources import runs

    spark = SparkSession.builder.appName(f"eventflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.format == "csv":
        result.write.mode("errorifexists").option("header", True).csv(args.out)
    else:
        print(runs.write_run(result, args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
