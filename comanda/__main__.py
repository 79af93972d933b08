"""Run a ready-made job over a data folder and write its result.

    python -m comanda list
    python -m comanda run partner_scorecard /data/pos /out/partner_scorecard [--format parquet]
    python -m comanda run partner_page_report /data/pos /out/january --year 2025 --month Janeiro

A page report writes each of its tables, as Parquet, to its own folder below the
output; it can be narrowed to companies, years, months (Portuguese names), days and
categories.

The data folder holds ``check_lines``, ``daily_targets`` and ``sales_feed``
as Parquet.  Use ``spark-submit`` with your cluster's settings in production;
without one, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from comanda import jobs
from comanda.model import Selection

SELECTIONS = (("companies", "--company", str), ("years", "--year", int), ("months", "--month", str),
              ("days", "--day", int), ("categories", "--category", str))
HELPERS = {"lines_of", "targets_of", "feed_of"}


def available() -> dict:
    """Jobs of ``comanda.jobs``: public functions taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="comanda", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    for name, option, kind in SELECTIONS:
        run.add_argument(option, dest=name, action="append", type=kind, help="page reports only; may be repeated")
    args = parser.parse_args(argv)
    found = available()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in found:
        print(f"unknown job {args.job!r}; try 'python -m comanda list'", file=sys.stderr)
        return 2
    chosen = {name: getattr(args, name) for name, _, _ in SELECTIONS}
    page = "out_dir" in inspect.signature(found[args.job]).parameters
    if not page and any(chosen.values()):
        print(f"{args.job} takes no selection; page reports do", file=sys.stderr)
        return 2
    if page and args.format != "parquet":
        print("page reports are written as parquet only", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"comanda-{args.job}").getOrCreate()
    if page:
        found[args.job](spark, args.data_dir, Selection(**chosen), args.out)
        return 0
    found[args.job](spark, args.data_dir).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
