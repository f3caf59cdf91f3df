"""Monitoring thresholds and dashboard bucketing at their edges, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import monitoring as mon
from quayside.operators import reports
from quayside.schemas import PIPELINE_RUNS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 29, 12, 0, tzinfo=UTC)


def runs(spark, rows):
    # Made-up run-log records for the thresholds below.
    full = [(r, p, s, e, T0, T0, d, n) for r, p, s, e, d, n in rows]
    return spark.createDataFrame(full, PIPELINE_RUNS)


def test_run_alert_thresholds(spark):
    df = runs(spark, [
        ("a", "ExportStatsDaily", "Failed", "boom", 3_600_000, 1000),
        ("b", "ExportStatsDaily", "failed", None, 3_600_001, 999),
        ("c", "Other", "Failed", "x", None, None),
        ("a", "ExportStatsDaily", "Failed", "boom", 3_600_000, 1000),  # the same record logged twice
    ])
    assert [r.run_id for r in mon.failed_run_alerts(df, "ExportStatsDaily").collect()] == ["a"]
    assert [r.run_id for r in mon.low_record_alerts(df).collect()] == ["b"]
    assert [r.run_id for r in mon.slow_run_alerts(df).collect()] == ["b"]
    errors = {r.error: r.failed_runs for r in mon.error_counts(df).collect()}
    assert errors == {"boom": 1, "x": 1}


def test_success_rate_window_and_empty_window(spark):
    as_of = dt.datetime(2024, 6, 30, tzinfo=UTC)
    rows = [("a", "P", "Succeeded", None, 1, 1), ("b", "P", "Failed", None, 1, 1)]
    df = runs(spark, rows)
    rate = mon.run_success_rate(df, as_of).first()
    assert (rate.runs, rate.succeeded, rate.success_rate_percent) == (2, 1, 50.0)
    empty = mon.run_success_rate(df, as_of + dt.timedelta(days=3)).first()
    assert (empty.runs, empty.success_rate_percent) == (0, None)


def test_histogram_and_heatmap_edges(spark):
    schema = "EventType string, VesselId string, DurationHours decimal(18,2), " \
             "PortLatitude decimal(18,6), PortLongitude decimal(18,6)"
    df = spark.createDataFrame([
        ("port_visit", "v1", Decimal("6.00"), Decimal("-0.500000"), Decimal("10.000000")),
        ("port_visit", "v2", Decimal("5.99"), Decimal("0.000000"), Decimal("10.999999")),
        ("port_visit", "v3", Decimal("0.00"), None, Decimal("1.000000")),
        ("port_visit", "v4", Decimal("-1.00"), Decimal("1.000000"), Decimal("1.000000")),
        ("fishing", "v5", Decimal("6.00"), Decimal("1.000000"), Decimal("1.000000")),
    ], schema)
    buckets = {r.bucket_start: r.visits for r in reports.stay_histogram(df).collect()}
    assert buckets == {Decimal("0.00"): 2, Decimal("6.00"): 1}  # negatives and other types excluded
    cells = {(r.lat_cell, r.lon_cell): r.visits for r in reports.activity_heatmap(df).collect()}
    assert cells == {(-1, 10): 1, (0, 10): 1, (1, 1): 1}


def test_freshness_can_be_negative(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 11, 1, 6, tzinfo=UTC), dt.datetime(2024, 10, 31, 18, tzinfo=UTC))],
        "StartTime timestamp, ProcessingDate timestamp",
    )
    row = reports.data_freshness(df, "2024-11-01T00:00:00Z").first()
    assert (row.start_age_hours, row.load_age_hours) == (-6.0, 6.0)
