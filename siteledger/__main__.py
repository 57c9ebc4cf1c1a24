"""Run one job over a folder of tables and write its result as Parquet.

    python -m siteledger list
    python -m siteledger run boq_totals --tables /data/erp --out /data/out/boq_totals

On a cluster, submit ``siteledger/__main__.py`` with ``spark-submit`` and the
package on ``--py-files``; the same arguments apply.

Every ``run_<job>(spark, folder)`` function of the library is a job. The
result is written to ``--out`` as a new folder; an existing folder is never
overwritten.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

MODULES = [
    "siteledger.operators.attendance",
    "siteledger.operators.billing",
    "siteledger.operators.boq",
    "siteledger.operators.boq_upload",
    "siteledger.operators.edits",
    "siteledger.operators.jobcards",
    "siteledger.operators.mirror",
    "siteledger.operators.tasks",
    "siteledger.plans.construction",
    "siteledger.plans.finance",
    "siteledger.plans.labour",
    "siteledger.plans.overview",
    "siteledger.plans.procurement",
    "siteledger.plans.schedule",
    "siteledger.sources.validation",
    "siteledger.streaming.attendance_daily",
    "siteledger.streaming.boq_upload_ingest",
    "siteledger.streaming.task_edit_state",
]


def jobs() -> dict:
    found = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == m:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="siteledger")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="new folder for the result")
    args = ap.parse_args(argv)
    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"siteledger-{args.job}").getOrCreate()
    table[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
