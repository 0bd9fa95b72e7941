"""Command line: run one report job over a tables folder and show or save its result.

    python -m classlens list
    python -m classlens run school_usage_search --tables /data/tables --param zone=2 --show 20
    python -m classlens run word_frequencies_by_zone --tables /data/tables --out /data/reports/words
    python -m classlens run school_usage_map --tables /data/tables --explain

Under spark-submit the session's master and settings come from the submit
command. ``--out`` writes the result as a new committed version of the table
at that folder (see ``classlens.sources.table_store``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from classlens.plans import loads, survey_reports, usage_reports
from classlens.sources import table_store

_MODULES = (usage_reports, survey_reports, loads)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public report job, by name: functions of (spark, tables_dir, **params)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _parse_params(pairs: list[str], fn: Callable[..., DataFrame]) -> dict[str, object]:
    signature = inspect.signature(fn)
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        if key not in signature.parameters:
            raise SystemExit(f"unknown parameter {key!r}; known: {', '.join(list(signature.parameters)[2:])}")
        default = signature.parameters[key].default
        value: object = raw
        if raw.lower() in ("", "none", "null"):
            value = None
        elif isinstance(default, bool):
            value = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            value = int(raw)
        elif isinstance(default, (list, tuple)) or key == "question_ids":
            value = [v for v in raw.split(",") if v]
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="classlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    run = sub.add_parser("run", help="run one report job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value (repeatable)")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--out", help="write the result as a new version of the table at this folder")
    run.add_argument("--format", default="parquet", help="output format for --out (parquet, json, csv, orc)")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan before running")
    run.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs (off by default)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        raise SystemExit(f"unknown job {args.job!r}; try 'python -m classlens list'")
    fn = available[args.job]
    builder = SparkSession.builder.appName(f"classlens-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = fn(spark, args.tables, **_parse_params(args.param, fn))
    if args.explain:
        result.explain("formatted")
    if args.out:
        version = table_store.write_table(result, args.out, fmt=args.format)
        print(f"wrote {args.out} version {version}")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
