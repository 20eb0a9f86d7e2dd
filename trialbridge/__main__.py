"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m trialbridge list
    python -m trialbridge <job> <tables_dir> <out_dir> [--master local[8]]

A job is any public ``name(spark, base)`` function of the ``trialbridge.plans``
modules, for example ``rejected_template_rows`` or ``study_sync``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from trialbridge.plans import (assignments, creation_delivery, history, onboarding, staffing, streams, studies, study_create,
                               study_sync, user_import)
from trialbridge.session import build_session

MODULES = (user_import, studies, assignments, staffing, history, onboarding, study_create, creation_delivery, study_sync,
           streams)


def jobs() -> dict[str, Callable]:
    """Every job: public functions of the plan modules taking (spark, base) first."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "base"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: list the jobs, or run one and write its result."""
    parser = argparse.ArgumentParser(prog="python -m trialbridge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    parser.add_argument("--out-root", help="folder where an incremental job keeps its runs and its cursor; "
                                           "the next run goes on from there")
    parser.add_argument("--cursor", help="change time after which an incremental job starts, instead of the stored one")
    parser.add_argument("--template", help="template CSV file or folder for csv_template_validation")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.out_dir:
        parser.error(f"unknown job or missing folders; run 'list' ({len(available)} jobs)")
    given = {k: v for k, v in (("out_root", args.out_root), ("cursor", args.cursor), ("template", args.template)) if v}
    if unknown := given.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir, **given)
    result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
