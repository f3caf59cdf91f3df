"""Command-line runner: ``python -m quayside JOB FOLDER [--master M] [--show N]``.

Runs one scheduled job (any public job of ``quayside.plans``) over the input
tables in FOLDER, prints its row count and, optionally, the first rows.  The
session takes ``spark.checkpoint.dir`` and ``spark.quayside.warehouse`` from
``--conf key=value`` options (or from spark-submit).
"""

from __future__ import annotations

import argparse
import importlib
import sys

JOB_MODULES = [
    "quayside.plans.event_reports",
    "quayside.plans.event_loads",
    "quayside.plans.export_runs",
    "quayside.plans.monitoring_runs",
    "quayside.plans.stream_runs",
]


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    """Every public job of the plan modules."""
    import inspect

    names = set()
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, value in vars(module).items():
            if inspect.isfunction(value) and value.__module__ == module_name and not name.startswith("_"):
                params = list(inspect.signature(value).parameters)
                if params[:2] == ["spark", "folder"]:
                    names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    parser = argparse.ArgumentParser(prog="python -m quayside", epilog="python -m quayside --list shows the jobs")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--master", default=None, help="e.g. local[8]; omit under spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    from quayside.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    result = find_job(args.job)(spark, args.folder)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
