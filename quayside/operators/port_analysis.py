"""Trailing-period summaries of the event fact: ports, vessels and countries.

Each summary is one grouped aggregation over the rows of a period, so Spark
combines partial aggregates on the map side before the shuffle; a hub port with
a large share of the rows only sends one partial row per task to the reducer.
Distinct counts are exact (Spark rewrites them into a two-level aggregation keyed
by group and value, which also spreads a hot group over many tasks).

The ``*_snapshots`` variants compute many run dates in one pass: each event is
tagged with the run dates whose window holds it, rows are pre-aggregated per
(group, value, run-date set), and only then fanned out to their run dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import (
    as_of_literal,
    exact_mean,
    in_period,
    parse_as_of,
    round_half_up,
)
from quayside.schemas import HOURS

PORT_VISIT = "port_visit"
FISHING = "fishing"


def _period_columns(as_of, days: int) -> list[Column]:
    end = parse_as_of(as_of)
    return [
        F.lit(end - dt.timedelta(days=days)).cast(T.TimestampType()).alias("AnalysisPeriodStart"),
        F.lit(end).cast(T.TimestampType()).alias("AnalysisPeriodEnd"),
        F.lit(end).cast(T.TimestampType()).alias("ProcessingDate"),
    ]


def _period(events: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with as_of - days <= StartTime <= as_of (and only the months they fall in)."""
    end = parse_as_of(as_of)
    return in_period(events, "StartTime", end - dt.timedelta(days=days), end)


def port_visit_rows(events: DataFrame) -> DataFrame:
    """Port visits that count towards port analysis: a port id and a positive duration."""
    return events.filter(
        (F.col("EventType") == PORT_VISIT) & F.col("PortId").isNotNull() & (F.col("DurationHours") > 0)
    )


def _port_measures() -> list[Column]:
    duration = F.col("DurationHours")
    return [
        F.max("PortName").alias("PortName"),
        F.max("PortCountry").alias("PortCountry"),
        F.count(F.lit(1)).alias("PortVisitCount"),
        exact_mean(duration).alias("AvgStayHours"),
        F.sum(duration).cast(HOURS).alias("TotalTradeHours"),
        F.count_distinct("VesselId").alias("PortVessels"),
    ]


def port_visit_analysis(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per port: visits, mean stay (rounded), trade hours and distinct vessels in the period."""
    period = _period(port_visit_rows(events), as_of, days)
    return period.groupBy("PortId").agg(*_port_measures()).select(
        "PortId",
        "PortName",
        "PortCountry",
        "PortVisitCount",
        "AvgStayHours",
        "TotalTradeHours",
        "PortVessels",
        *_period_columns(as_of, days),
    )


def most_frequent_port(visits: DataFrame) -> DataFrame:
    """Each vessel's most visited port name.

    NULL names form a group and can win; ties go to a non-NULL name, then the
    least name.  Two aggregations, both with map-side combining.
    """
    per_name = visits.groupBy("VesselId", "PortName").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct((-F.col("n")).alias("neg_n"), F.col("PortName").isNull().alias("is_null"), F.col("PortName"))
    return per_name.groupBy("VesselId").agg(F.min_by("PortName", rank_key).alias("MostFrequentPort"))


def vessel_activity_summary(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per vessel in the period: visits, ports, mean stay, fishing events, hours and favourite port."""
    period = _period(events, as_of, days)
    is_visit = F.col("EventType") == PORT_VISIT
    visit_hours = F.when(is_visit, F.col("DurationHours"))
    summary = period.groupBy("VesselId").agg(
        F.max("VesselName").alias("VesselName"),
        F.max("VesselFlag").alias("VesselFlag"),
        F.max("VesselClass").alias("VesselClass"),
        F.count_if(is_visit).alias("TotalPortVisits"),
        F.count_distinct(F.when(is_visit, F.col("PortId"))).alias("UniquePortsVisited"),
        F.count_if(F.col("EventType") == FISHING).alias("TotalFishingEvents"),
        round_half_up(F.try_divide(F.sum(visit_hours), F.count(visit_hours))).alias("AvgPortStayHours"),
        F.sum("DurationHours").cast(HOURS).alias("TotalActivityHours"),
    )
    favourite = most_frequent_port(period.filter(is_visit))
    return summary.join(favourite, "VesselId", "left").select(
        "VesselId",
        "VesselName",
        "VesselFlag",
        "VesselClass",
        "TotalPortVisits",
        "UniquePortsVisited",
        "TotalFishingEvents",
        "AvgPortStayHours",
        "TotalActivityHours",
        "MostFrequentPort",
        as_of_literal(as_of).alias("ProcessingDate"),
    )


def country_visit_rows(events: DataFrame) -> DataFrame:
    """Port visits with a country and a positive duration (the port id may be missing)."""
    return events.filter(
        (F.col("EventType") == PORT_VISIT) & F.col("PortCountry").isNotNull() & (F.col("DurationHours") > 0)
    )


def _country_measures() -> list[Column]:
    return [
        F.count_distinct("PortId").alias("TotalPorts"),
        F.count(F.lit(1)).alias("TotalPortVisits"),
        F.count_distinct("VesselId").alias("TotalVessels"),
        F.sum("DurationHours").cast(HOURS).alias("TotalTradeHours"),
        exact_mean(F.col("DurationHours")).alias("AvgPortEfficiency"),
    ]


def _rank_countries(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # The input is one row per country (per run date), a set bounded by the
    # number of countries, so ranking it in one partition per run date is cheap.
    order = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.col("TotalTradeHours").desc_nulls_last(), F.col("Country").asc())
    )
    return summary.withColumn("TradeVolumeRank", order.cast(T.LongType()))


def country_trade_summary(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per port country in the period: ports, visits, vessels, trade hours, mean stay and rank."""
    period = _period(country_visit_rows(events), as_of, days)
    summary = period.groupBy(F.col("PortCountry").alias("Country")).agg(*_country_measures())
    return _rank_countries(summary).select(
        "Country",
        "TotalPorts",
        "TotalPortVisits",
        "TotalVessels",
        "TotalTradeHours",
        "AvgPortEfficiency",
        "TradeVolumeRank",
        as_of_literal(as_of).alias("ProcessingDate"),
    )


# -- many run dates in one pass ---------------------------------------------------


def tag_run_dates(rows: DataFrame, as_ofs: Sequence, days: int, ts: str = "StartTime") -> DataFrame:
    """Add ``run_dates``: the run times whose trailing window (as_of - days .. as_of) holds the row.

    Rows outside every window are dropped, and the scan is limited to the union
    of the windows so the time predicate reaches the Parquet reader.
    """
    ends = sorted(parse_as_of(a) for a in as_ofs)
    lower = ends[0] - dt.timedelta(days=days)
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    candidates = F.array(*[F.lit(e).cast(T.TimestampType()) for e in ends])
    t = F.col(ts)
    bounded = in_period(rows, ts, lower, ends[-1])
    tagged = bounded.withColumn("run_dates", F.filter(candidates, lambda a: (t >= a - span) & (t <= a)))
    return tagged.filter(F.size("run_dates") > 0)


def port_visit_analysis_snapshots(events: DataFrame, as_ofs: Sequence, days: int = 30) -> DataFrame:
    """port_visit_analysis for every run time in ``as_ofs``, computed in one job."""
    tagged = tag_run_dates(port_visit_rows(events), as_ofs, days)
    # Pre-aggregate per (port, vessel, run-date set) before fanning out to run dates.
    partial = tagged.groupBy("PortId", "VesselId", "run_dates").agg(
        F.max("PortName").alias("PortName"),
        F.max("PortCountry").alias("PortCountry"),
        F.count(F.lit(1)).alias("n"),
        F.sum("DurationHours").alias("hours"),
    )
    fanned = partial.withColumn("ProcessingDate", F.explode("run_dates"))
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    return fanned.groupBy("ProcessingDate", "PortId").agg(
        F.max("PortName").alias("PortName"),
        F.max("PortCountry").alias("PortCountry"),
        F.sum("n").alias("PortVisitCount"),
        round_half_up(F.try_divide(F.sum("hours"), F.sum("n"))).alias("AvgStayHours"),
        F.sum("hours").cast(HOURS).alias("TotalTradeHours"),
        F.count_distinct("VesselId").alias("PortVessels"),
    ).select(
        "ProcessingDate",
        "PortId",
        "PortName",
        "PortCountry",
        "PortVisitCount",
        "AvgStayHours",
        "TotalTradeHours",
        "PortVessels",
        (F.col("ProcessingDate") - span).alias("AnalysisPeriodStart"),
        F.col("ProcessingDate").alias("AnalysisPeriodEnd"),
    )


def country_trade_snapshots(events: DataFrame, as_ofs: Sequence, days: int = 30) -> DataFrame:
    """country_trade_summary for every run time in ``as_ofs``, computed in one job."""
    tagged = tag_run_dates(country_visit_rows(events), as_ofs, days)
    fanned = tagged.withColumn("ProcessingDate", F.explode("run_dates"))
    summary = fanned.groupBy("ProcessingDate", F.col("PortCountry").alias("Country")).agg(*_country_measures())
    return _rank_countries(summary, ["ProcessingDate"]).select(
        "Country",
        "TotalPorts",
        "TotalPortVisits",
        "TotalVessels",
        "TotalTradeHours",
        "AvgPortEfficiency",
        "TradeVolumeRank",
        "ProcessingDate",
    )


def regional_trade(country_snapshots: DataFrame) -> DataFrame:
    """Over stored country snapshots: snapshot rows, summed trade hours and mean efficiency."""
    return country_snapshots.groupBy("Country").agg(
        F.count(F.lit(1)).alias("TotalPorts"),
        F.sum("TotalTradeHours").cast(HOURS).alias("RegionTradeVolume"),
        exact_mean(F.col("AvgPortEfficiency")).alias("RegionEfficiency"),
    )
