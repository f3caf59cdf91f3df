"""Collects the DuckDB reference SQL of every job, keyed by job name.

A constant ``<NAME>_SQL`` in one of the ``*_sql`` modules of this package states
what the job ``<name>`` returns.  The SQL reads views named after the
input tables (``event_fact``, ``event_feed``, ``sheet_rows``, ...).
"""

from __future__ import annotations

import importlib

SQL_MODULES = [
    "quayside.plans.event_reports_sql",
    "quayside.plans.event_loads_sql",
    "quayside.plans.export_runs_sql",
    "quayside.plans.monitoring_runs_sql",
    "quayside.plans.stream_runs_sql",
]


def reference_sql(extra_modules: tuple[str, ...] = ()) -> dict[str, str]:
    found: dict[str, str] = {}
    for name in [*SQL_MODULES, *extra_modules]:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found
