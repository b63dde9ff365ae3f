"""Run one named job and write its result: ``python -m roadpulse JOB TABLES_DIR OUTPUT``.

With ``spark-submit``, submit this module's file (or the installed package's
``roadpulse/__main__.py``) with the same arguments. ``--list`` prints the
job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadpulse.plans import alerting, dimension, logs, operators, routes, streams, topics, trajectory
from roadpulse.session import build_session

MODULES = (trajectory, alerting, logs, dimension, routes, topics, streams, operators)


def jobs() -> dict:
    """Every job function (spark, tables_dir) defined in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadpulse", description="Run one fleet-telemetry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"roadpulse-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
