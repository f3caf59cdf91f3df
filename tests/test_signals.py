"""Jobs without reference SQL, checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators import approximate, signals
from quayside.plans.export_runs import export_fact
from quayside.sources import tables


def test_distinct_vessel_estimates_within_bounds(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/sf0.01")
    est = approximate.approx_port_vessels(events).toPandas()
    visits = events.filter("EventType = 'port_visit' AND PortId IS NOT NULL").select(
        "PortId", F.trunc(F.to_date("StartTime"), "month").alias("month"), "VesselId"
    ).toPandas()
    exact = visits.groupby(["PortId", "month"]).agg(n=("VesselId", "nunique"), v=("VesselId", "size")).reset_index()
    both = est.merge(exact, on=["PortId", "month"], how="outer")
    assert len(both) == len(est) == len(exact)
    assert (both["visits"] == both["v"]).all()
    small = both[both["n"] <= 100]
    assert (small["vessels_estimate"] == small["n"]).all()
    assert ((both["vessels_estimate"] - both["n"]).abs() <= 0.05 * both["n"]).all()


def test_stay_quantiles_are_observed_values_near_exact_ranks(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/sf0.01")
    got = approximate.approx_stay_quantiles(events).toPandas().set_index("PortId")
    stays = events.filter("EventType = 'port_visit' AND PortId IS NOT NULL AND DurationHours > 0").select(
        "PortId", F.col("DurationHours").cast("double").alias("d")
    ).toPandas()
    for port, group in stays.groupby("PortId"):
        values = sorted(group["d"])
        n = len(values)
        tolerance = max(1, math.ceil(0.01 * n))
        for column, p in (("median_hours", 0.5), ("p90_hours", 0.9)):
            reported = got.loc[port, column]
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert ranks, (port, column)
            assert min(abs(r - math.ceil(p * n)) for r in ranks) <= tolerance
        assert got.loc[port, "visits"] == n


def test_growth_alerts_match_brute_force(spark, data_dir):
    from quayside.plans.export_runs import export_growth_alerts

    fact = export_fact(spark, f"{data_dir}/sf0.01")
    got = {(r.level, r.Category, r.Market) for r in export_growth_alerts(spark, f"{data_dir}/sf0.01").collect()}
    rows = fact.select("Category", "Market", "Current_Week_Volume", "Previous_Year_Volume").toPandas()
    expected = set()
    for level, keys in (("market", ["Category", "Market"]), ("category", ["Category"])):
        sums = rows.groupby(keys)[["Current_Week_Volume", "Previous_Year_Volume"]].sum().reset_index()
        for r in sums.itertuples():
            cur, prev = float(r.Current_Week_Volume), float(r.Previous_Year_Volume)
            if (prev == 0 and cur > 0) or (prev > 0 and (cur - prev) / prev * 100 >= 25):
                expected.add((level, r.Category, getattr(r, "Market", None)))
    assert got == expected


def test_anomalies_match_brute_force(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/sf0.01")
    got = {(r.PortId, r.visit_date) for r in signals.port_visit_anomalies(events).collect()}
    visits = events.filter("EventType = 'port_visit' AND PortId IS NOT NULL AND DurationHours > 0").select(
        "PortId", F.to_date("StartTime").alias("day"), F.col("DurationHours").cast("double").alias("d")
    ).toPandas()
    daily = visits.groupby(["PortId", "day"]).agg(visits=("d", "size"), stay=("d", "mean")).reset_index()
    last = daily["day"].max()
    opened = daily.groupby("PortId")["day"].min()
    every_day = [(port, first + dt.timedelta(n)) for port, first in opened.items() for n in range((last - first).days + 1)]
    daily = pd.DataFrame(every_day, columns=["PortId", "day"]).merge(daily, how="left").fillna({"visits": 0})

    def lower_median(values):
        # The sketch returns an observed value: the lower median for an even count.
        ordered = sorted(values)
        return ordered[math.ceil(0.5 * len(ordered)) - 1]

    expected = set()
    for port, g in daily.groupby("PortId"):
        for col in ("visits", "stay"):
            med = lower_median(g[col].dropna().tolist())
            mad = lower_median((g[col] - med).abs().dropna().tolist())
            z = (g[col] - med) / max(mad * 1.4826, math.sqrt(max(med, 1)) if col == "visits" else med / 4)
            expected |= {(port, day) for day, score in zip(g["day"], z) if abs(score) > 3.5}
    assert got == expected


def test_a_quiet_port_with_one_busy_day_is_flagged(spark):
    days = [1] * 20 + [50] + [1] * 3
    rows = [("p", "port_visit", f"2024-03-{day:02d} 08:00:00", 5.0) for day, n in enumerate(days, 1) for _ in range(n)]
    events = spark.createDataFrame(rows, "PortId string, EventType string, StartTime string, DurationHours double").withColumn(
        "StartTime", F.to_timestamp("StartTime")
    )
    found = signals.port_visit_anomalies(events).collect()
    assert [(r.visits, r.reason) for r in found] == [(50, "visits")]


def test_a_busy_port_that_falls_silent_is_flagged(spark):
    rows = [("busy", "port_visit", dt.datetime(2024, 3, day, 8), 5.0) for day in range(1, 29) for _ in range(0 if day == 20 else 30)]
    rows += [("other", "port_visit", dt.datetime(2024, 3, 29, 8), 5.0)]
    events = spark.createDataFrame(rows, "PortId string, EventType string, StartTime timestamp, DurationHours double")
    found = signals.port_visit_anomalies(events).orderBy("visit_date").collect()
    assert [(r.PortId, r.visit_date.day, r.visits, r.reason) for r in found] == [("busy", 20, 0, "visits"), ("busy", 29, 0, "visits")]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("as_of", ["2024-06-01", "2024-09-01"])
def test_port_forecast_is_no_worse_than_the_last_four_weeks(spark, data_dir, size, as_of):
    start = dt.date.fromisoformat(as_of)
    events = tables.event_fact(spark, f"{data_dir}/{size}").filter("EventType = 'port_visit' AND PortId IS NOT NULL")
    got = signals.port_activity_forecast(events, as_of).toPandas()
    daily = events.groupBy("PortId", F.to_date("StartTime").alias("visit_date")).agg(F.count("*").alias("n")).toPandas()
    before = daily[daily["visit_date"] < start]
    assert len(got) == 30 * before["PortId"].nunique() and (got["predicted_visits"] >= 0).all()
    recent = before[before["visit_date"] >= start - dt.timedelta(28)].groupby("PortId")["n"].sum() / 28
    both = got.merge(daily, how="left", on=["PortId", "visit_date"]).fillna({"n": 0})
    plain = both["PortId"].map(recent).fillna(0)
    assert ((both["predicted_visits"] - both["n"]) ** 2).sum() <= 1.02 * ((plain - both["n"]) ** 2).sum()


def test_port_forecast_ignores_later_visits_and_keeps_rare_ports(spark):
    def forecast(rows):
        events = spark.createDataFrame([("port_visit", port, dt.datetime(*day)) for port, day in rows], "EventType string, PortId string, StartTime timestamp")
        return {(r.PortId, r.visit_date.day): r.predicted_visits for r in signals.port_activity_forecast(events, "2024-09-01", horizon=2).collect()}

    rows = [("a", (2024, 8, 31, 23, 59, 59)), ("a", (2024, 8, 30)), ("old", (2023, 1, 1))]
    known = forecast(rows)
    assert set(known) == {("a", 1), ("a", 2), ("old", 1), ("old", 2)}
    assert known["old", 1] == 0 < known["a", 1]
    assert forecast([*rows, ("a", (2024, 9, 1)), ("new", (2024, 9, 2))]) == known


def test_growth_alerts_cover_small_and_new_markets(spark):
    rows = spark.createDataFrame([("c", "small", 3.0, 1.0), ("c", "new", 30.0, 0.0), ("c", "flat", 30.0, 30.0)], "Category string, Market string, cur double, prev double")
    exports = rows.select("Category", "Market", *(F.col(a).cast("decimal(18,2)").alias(b) for a, b in (("cur", "Current_Week_Volume"), ("prev", "Previous_Year_Volume"))))
    assert {r.Market: r.severity for r in signals.export_growth_alerts(exports).collect()} == {"small": "Low", "new": "Medium"}


def test_forecast_starts_after_the_latest_sheet(spark, data_dir):
    fact = export_fact(spark, f"{data_dir}/sf0.01")
    newest = fact.groupBy("Category").agg(F.max_by("Week", "Source_Path").alias("week"), F.max("Source_Path").alias("path")).collect()
    following = {}
    for r in newest:
        fetched = dt.date(*map(int, r.path.split("/")[2:5])).isocalendar()
        year = fetched.year - (r.week > fetched.week)
        following[r.Category] = 1 if r.week == dt.date(year, 12, 28).isocalendar().week else r.week + 1
    for r in signals.export_volume_forecast(fact, horizon=1).select("Category", "Week").distinct().collect():
        assert r.Week == following[r.Category]


def test_forecast_beats_a_flat_guess_on_held_out_weeks(spark, data_dir):
    # Hold out each category's latest sheet (its newest fetch); forecast every week number
    # from the rest and score the weeks of the held-out sheets.
    fact = export_fact(spark, f"{data_dir}/sf0.1")
    newest = fact.groupBy("Category").agg(F.max("Source_Path").alias("newest"))
    tagged = fact.join(newest, "Category")
    history = tagged.filter(F.col("Source_Path") != F.col("newest")).drop("newest")
    held_out = (
        tagged.filter(F.col("Source_Path") == F.col("newest"))
        .groupBy("Category", "Market", "Week")
        .agg(F.avg(F.col("Current_Week_Volume").cast("double")).alias("actual"))
    )
    forecast = signals.export_volume_forecast(history, horizon=53)
    scored = forecast.join(held_out, ["Category", "Market", "Week"]).filter("forecast_volume IS NOT NULL").toPandas()
    flat = history.groupBy("Category", "Market").agg(
        F.avg(F.col("Current_Week_Volume").cast("double")).alias("flat")
    ).toPandas()
    scored = scored.merge(flat, on=["Category", "Market"])
    assert len(scored) > 0
    model_error = (scored["forecast_volume"] - scored["actual"]).abs().sum()
    flat_error = (scored["flat"] - scored["actual"]).abs().sum()
    assert model_error <= flat_error


def test_last_week_of_a_year_depends_on_the_year(spark):
    paths = [("raw/exports/2024/12/30/a/x-uke-52.xlsx", 52), ("raw/exports/2021/01/05/a/x-uke-53.xlsx", 53), ("raw/exports/2020/12/29/a/x-uke-52.xlsx", 52), ("x-uke-52.xlsx", 52)]
    weeks = spark.createDataFrame(paths, "path string, week int").select(signals.weeks_of_year(F.col("path"), F.col("week")).alias("n"))
    assert [row.n for row in weeks.collect()] == [52, 53, 53, 52]
