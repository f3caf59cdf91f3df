"""Physical plans: pushdown and pruning reach the scan, reports stay in the JVM, hot keys are pre-aggregated."""

from __future__ import annotations

import re

import pytest

from quayside.operators import port_analysis, reports, scoring
from quayside.plans import event_reports
from quayside.sources import tables

AS_OF = "2024-10-31T00:00:00Z"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.event_fact(spark, f"{data_dir}/sf0.01")


def test_period_filter_and_columns_reach_the_scan(events):
    text = formatted(port_analysis.port_visit_analysis(events, AS_OF))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "EqualTo(EventType,port_visit)" in pushed
    assert "GreaterThanOrEqual(StartTime," in pushed and "LessThanOrEqual(StartTime," in pushed
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert "VesselName" not in schema and "EndTime" not in schema


@pytest.mark.parametrize(
    "build",
    [
        lambda e: port_analysis.port_visit_analysis(e, AS_OF),
        lambda e: port_analysis.vessel_activity_summary(e, AS_OF),
        lambda e: port_analysis.country_trade_summary(e, AS_OF),
        lambda e: reports.port_visit_stats(e),
        lambda e: reports.event_kpis(e),
        lambda e: reports.daily_view(e),
    ],
)
def test_reports_run_without_python_and_combine_before_shuffling(events, build):
    text = plan_of(build(events))
    assert not any(node in text for node in PYTHON_NODES)
    # Every shuffle of an aggregation is fed by a partial (map-side) aggregate.
    assert "partial_" in text


def test_only_one_row_aggregates_are_broadcast(spark, events):
    ports = port_analysis.port_visit_analysis(events, AS_OF)
    text = formatted(scoring.investment_insights(ports, AS_OF))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text
    for build in (lambda: reports.port_view(events), lambda: reports.vessel_stats(events)):
        assert "Broadcast" not in plan_of(build())


def test_trajectory_windows_never_hold_a_whole_vessel(spark, data_dir):
    text = formatted(event_reports.vessel_trajectory(spark, f"{data_dir}/sf0.01"))
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[(.*?)\]\nArguments: \[.*?\], \[(.*?)\], ", text)
    assert windows
    for inputs, partition in windows:
        if "EventId" in inputs:
            # Row-level windows are cut by day; only the per-(vessel, day) counts are windowed per vessel.
            assert "_bucket" in partition
        else:
            assert "_n#" in inputs
