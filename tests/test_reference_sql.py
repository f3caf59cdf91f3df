"""Every job with reference SQL returns what the SQL returns, on two data folders."""

from __future__ import annotations

import importlib

import pytest

from compare import diff, duck_connection
from quayside.plans.reference_sql import reference_sql

PLAN_MODULES = [
    "quayside.plans.event_reports",
    "quayside.plans.event_loads",
    "quayside.plans.export_runs",
    "quayside.plans.monitoring_runs",
    "quayside.plans.stream_runs",
]
FOLDERS = ["sf0.001", "odd"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(module_name)
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duck_connection(path)
    problem = diff(find_job(name)(spark, path), con, SQL[name])
    assert problem is None, problem


TIME_SENSITIVE = ["daily_trend", "event_kpis", "date_dimension", "recent_event_detail", "hourly_run_duration",
                  "record_volume_trend", "port_analysis_backfill", "event_upsert"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_reference_sql_does_not_depend_on_the_sql_session_zone(spark, data_dir, name):
    path = f"{data_dir}/sf0.001"
    con = duck_connection(path)
    con.execute("SET TimeZone = 'America/New_York'")
    problem = diff(find_job(name)(spark, path), con, SQL[name])
    assert problem is None, problem
