"""Run one job from the command line.

    python -m farebox <job> <tables_dir> [--master local[8]] [--show 20]

Jobs are the functions of ``farebox.jobs`` taking ``(spark, tables_dir)``,
e.g. ``full_rebuild``, ``quality_report`` or ``mart_top_routes``. A job that
reports declared checks exits with an error if one of them failed.
"""

from __future__ import annotations

import argparse
import inspect

from farebox.jobs import files, incremental, lasting, models, pipeline, reports
from farebox.plans.quality import suite_passed
from farebox.session import build_session

MODULES = [models, pipeline, incremental, reports, files, lasting]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="farebox", description="Run a farebox job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    result.show(args.show, truncate=False)
    if {"passed", "failed_rules"} & set(result.columns) and not suite_passed(result):
        raise SystemExit("a declared check failed")


if __name__ == "__main__":
    main()
