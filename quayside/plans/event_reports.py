"""Port, vessel and country reports over the event fact of a data folder.

Every job takes ``(spark, folder)``: ``folder`` holds ``event_fact.parquet``.
Jobs that the schedule stores write their result to the warehouse folder
(see ``quayside.session.warehouse_dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import parse_as_of
from quayside.operators import approximate, port_analysis, port_traffic, reports, scoring, signals
from quayside.operators.sequencing import number_within_group
from quayside.plans import defaults as D
from quayside.plans.concurrent import run_together
from quayside.session import use_utc, warehouse_dir
from quayside.sources import delimited, tables
from quayside.sources.warehouse import Warehouse


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_fact(spark, folder)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, warehouse_dir(spark))


# -- stored 30-day snapshots --------------------------------------------------------


def port_visit_analysis(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF, days: int = D.PERIOD_DAYS) -> DataFrame:
    """Per port over the trailing period; replaces the as_of snapshot."""
    rows = port_analysis.port_visit_analysis(_events(spark, folder), as_of, days)
    return _warehouse(spark).replace_snapshot("port_visit_analysis", rows, as_of)


def _scored(spark: SparkSession, folder: str, as_of, days: int, lite: bool) -> tuple[DataFrame, DataFrame]:
    ports = port_visit_analysis(spark, folder, as_of, days)
    table = "investment_insights_lite" if lite else "investment_insights"
    insights = _warehouse(spark).replace_snapshot(table, scoring.investment_insights(ports, as_of, lite=lite), as_of)
    return ports, insights


def investment_insights(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF, days: int = D.PERIOD_DAYS) -> DataFrame:
    """Port analysis for the period, then investment scores; both snapshots are replaced."""
    return _scored(spark, folder, as_of, days, lite=False)[1]


def investment_insights_lite(
    spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF, days: int = D.PERIOD_DAYS
) -> DataFrame:
    """Lite scoring: growth on vessels only, shorter HIGH recommendation."""
    return _scored(spark, folder, as_of, days, lite=True)[1]


def vessel_activity_summary(
    spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF, days: int = D.PERIOD_DAYS
) -> DataFrame:
    """Per vessel over the period: visits, ports, mean stay, fishing events, hours, favourite port.

    Replaces the as_of snapshot.
    """
    rows = port_analysis.vessel_activity_summary(_events(spark, folder), as_of, days)
    return _warehouse(spark).replace_snapshot("vessel_activity_summary", rows, as_of)


def country_trade_summary(
    spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF, days: int = D.PERIOD_DAYS
) -> DataFrame:
    """Per port country over the period: ports, visits, vessels, trade hours, mean stay and rank.

    Replaces the as_of snapshot.
    """
    rows = port_analysis.country_trade_summary(_events(spark, folder), as_of, days)
    return _warehouse(spark).replace_snapshot("country_trade_summary", rows, as_of)


def _month_starts(first: str, last: str) -> list[dt.datetime]:
    cur, end = parse_as_of(first + "T00:00:00Z"), parse_as_of(last + "T00:00:00Z")
    out = []
    while cur <= end:
        out.append(cur)
        cur = cur.replace(year=cur.year + cur.month // 12, month=cur.month % 12 + 1)
    return out


def _days(first: str, last: str) -> list[dt.datetime]:
    cur, end = parse_as_of(first + "T00:00:00Z"), parse_as_of(last + "T00:00:00Z")
    out = []
    while cur <= end:
        out.append(cur)
        cur += dt.timedelta(days=1)
    return out


def regional_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Country snapshots at every month start, summed per country (one pass over the events)."""
    as_ofs = _month_starts(D.REGIONAL_FIRST_MONTH, D.REGIONAL_LAST_MONTH)
    snapshots = port_analysis.country_trade_snapshots(_events(spark, folder), as_ofs, D.PERIOD_DAYS)
    return port_analysis.regional_trade(snapshots)


def port_analysis_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily port analysis snapshots for a month of run dates, in one job; each date is replaced."""
    as_ofs = _days(D.BACKFILL_FIRST_DAY, D.BACKFILL_LAST_DAY)
    rows = port_analysis.port_visit_analysis_snapshots(_events(spark, folder), as_ofs, D.PERIOD_DAYS)
    return _warehouse(spark).replace_snapshots("port_visit_analysis", rows, as_ofs)


def top_investments(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """The ten best-scored HIGH-priority ports with country, trade hours and expected return."""
    ports, insights = _scored(spark, folder, as_of, D.PERIOD_DAYS, lite=False)
    return reports.top_investments(insights, ports)


def priority_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ports whose priority changed between the previous and the current monthly snapshot."""
    previous, current = run_together(
        lambda: investment_insights(spark, folder, D.PREVIOUS_REPORT_AS_OF),
        lambda: investment_insights(spark, folder, D.REPORT_AS_OF),
    )
    return scoring.priority_changes(previous, current)


def port_investment_map(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """Each scored port's latest known position with its priority and expected return."""
    insights = investment_insights(spark, folder, as_of)
    return reports.port_investment_map(insights, _events(spark, folder), as_of)


def top_vessels(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """The twenty vessels with most port visits in the 30-day vessel summary."""
    return reports.top_vessels(vessel_activity_summary(spark, folder, as_of))


# -- saved reports ---------------------------------------------------------------------


def data_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: events, distinct vessels and ports, first and last start."""
    return reports.data_overview(_events(spark, folder))


def port_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per port name and id: events, distinct vessels, mean duration; busiest first."""
    return reports.port_visit_stats(_events(spark, folder))


def vessel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel: events, distinct ports, total duration; most active first."""
    return reports.vessel_stats(_events(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC start date: events, active vessels and ports; newest first."""
    return reports.daily_trend(_events(spark, folder))


def port_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per port name: mean, least, greatest and sample deviation of durations."""
    return reports.port_duration_stats(_events(spark, folder))


def vessel_frequency_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels per activity band of their event count."""
    return reports.vessel_frequency_bands(_events(spark, folder))


def event_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per event type and month (NULL counted as a distinct value)."""
    return reports.event_kpis(_events(spark, folder))


def sliced_event_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per port country under the default date and type slicers."""
    return reports.sliced_event_kpis(_events(spark, folder), ["PortCountry"], **D.EVENT_SLICE)


def top_ports_recent(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """The ten busiest port names of the last seven days."""
    return reports.top_ports_recent(_events(spark, folder), as_of, D.RECENT_DAYS)


def top_ports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest port names of all time."""
    return reports.top_ports(_events(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of every UTC date from the first to the last event start."""
    return reports.date_dimension(_events(spark, folder))


def stay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Port visits per six-hour duration bucket."""
    return reports.stay_histogram(_events(spark, folder))


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Port visits and distinct vessels per one-degree cell."""
    return reports.activity_heatmap(_events(spark, folder))


def data_freshness(spark: SparkSession, folder: str, as_of=D.FRESHNESS_AS_OF) -> DataFrame:
    """Age in hours of the newest event start and the newest load."""
    return reports.data_freshness(_events(spark, folder), as_of)


def country_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per port country over valid visits: visits, ports, vessels, mean and total duration."""
    return reports.country_visit_stats(reports.valid_port_visits(_events(spark, folder)))


def port_summary_stats(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """Valid-visit summary per port location; also written as one delimited file with a header."""
    rows = reports.port_summary_stats(reports.valid_port_visits(_events(spark, folder)), as_of)
    target = _warehouse(spark).path("port_summary_stats.csv")
    delimited.write_single_csv(rows, target)
    return rows


def _port_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).filter((F.col("EventType") == reports.PORT_VISIT) & F.col("PortId").isNotNull())


def port_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Most vessels in port at the same time, per port and day."""
    return port_traffic.port_occupancy(reports.valid_port_visits(_events(spark, folder)))


def conflicting_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that put one vessel in two ports at once."""
    return port_traffic.conflicting_visits(reports.valid_port_visits(_events(spark, folder)))


def voyage_network(spark: SparkSession, folder: str) -> DataFrame:
    """Voyages, vessels and sailing time between each pair of ports."""
    return port_traffic.voyage_network(_port_calls(spark, folder))


def vessel_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's port calls in time order, numbered without a per-vessel single task."""
    calls = _port_calls(spark, folder)
    numbered = number_within_group(
        calls,
        "VesselId",
        [F.col("StartTime").asc(), F.col("EventId").asc()],
        F.to_date("StartTime"),
    )
    return numbered.select(
        "VesselId",
        "seq",
        "EventId",
        "PortId",
        "PortName",
        "StartTime",
        "EndTime",
        F.col("PortLatitude").alias("latitude"),
        F.col("PortLongitude").alias("longitude"),
    )


# -- dashboard tables --------------------------------------------------------------------


def recent_event_detail(spark: SparkSession, folder: str, as_of=D.REPORT_AS_OF) -> DataFrame:
    """Dashboard table of recent events with date, hour and weekday; rewritten on each run."""
    rows = reports.recent_event_detail(_events(spark, folder), as_of, D.PERIOD_DAYS)
    return _warehouse(spark).overwrite("dashboard/recent_event_detail", rows).orderBy(
        F.col("StartTime").desc(), F.col("EventId").asc()
    )


def port_view(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard port table: events, vessels, mean duration, first and last start; rewritten on each run."""
    return _warehouse(spark).overwrite("dashboard/port_view", reports.port_view(_events(spark, folder)))


def vessel_view(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard vessel table: events, ports, total duration, first and last activity; rewritten on each run."""
    return _warehouse(spark).overwrite("dashboard/vessel_view", reports.vessel_view(_events(spark, folder)))


def daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard daily table: events, vessels, ports, mean duration; rewritten on each run."""
    rows = reports.daily_view(_events(spark, folder))
    return _warehouse(spark).overwrite("dashboard/daily_view", rows).orderBy(F.col("EventDate").desc())


def event_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the four event dashboard tables and report their row counts."""
    jobs = {
        "recent_event_detail": recent_event_detail,
        "port_view": port_view,
        "vessel_view": vessel_view,
        "daily_view": daily_view,
    }
    written = run_together(*[lambda job=job: job(spark, folder).count() for job in jobs.values()])
    counts = list(zip(jobs, written))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- approximate dashboard aggregates ----------------------------------------------------------


def approx_port_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vessels per port and month (mergeable HLL sketches)."""
    return approximate.approx_port_vessels(_events(spark, folder))


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile stay per port."""
    return approximate.approx_stay_quantiles(_events(spark, folder))


def port_activity_forecast(spark: SparkSession, folder: str, as_of: str = D.FORECAST_AS_OF) -> DataFrame:
    """Visits to expect at each port on each of the next 30 days."""
    return signals.port_activity_forecast(_events(spark, folder), as_of)


def port_visit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Ports and days whose visit count or mean stay departs from the port's usual pattern."""
    return signals.port_visit_anomalies(_events(spark, folder))


def port_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per port id: spellings of its name in use and the canonical display name."""
    return reports.port_name_variants(_events(spark, folder))
