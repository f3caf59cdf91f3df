"""Saved reports and dashboard views over the event fact.

All reports are grouped aggregations (map-side combined, so a hub port or busy
day does not pile up in one task) followed, where the report is ordered, by a
sort of the much smaller aggregate.  Top-k reports use ``orderBy().limit()``,
which Spark plans as a per-task top-k plus a final merge of k rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import (
    as_of_literal,
    count_distinct_with_null,
    database_text,
    hours_between,
    in_period,
    mean_as_double,
    parse_as_of,
    strip_unicode,
)
from quayside.schemas import HOURS

PORT_VISIT = "port_visit"

# Vessel activity bands by number of events (upper bounds inclusive).
FREQUENCY_BANDS = [
    (1, "Single Visit"),
    (5, "Low Frequency (2-5 visits)"),
    (20, "Medium Frequency (6-20 visits)"),
]
TOP_BAND = "High Frequency (20+ visits)"


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in ``order`` numbered 1..k (k rows reach the final task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def data_overview(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count(F.lit(1)).alias("TotalEvents"),
        F.count_distinct("VesselId").alias("UniqueVessels"),
        F.count_distinct("PortId").alias("UniquePorts"),
        F.min("StartTime").alias("EarliestEventTime"),
        F.max("StartTime").alias("LatestEventTime"),
    )


def _names(events: DataFrame, database_collation: bool, *columns: str) -> DataFrame:
    """Optionally compare the given text columns as the reporting database does."""
    if not database_collation:
        return events
    return events.select(*[database_text(F.col(c)).alias(c) if c in columns else F.col(c) for c in events.columns])


def port_visit_stats(events: DataFrame, database_collation: bool = False) -> DataFrame:
    """Per (PortName, PortId); with ``database_collation`` names differing only in case or
    trailing spaces form one group, as in the reporting database."""
    events = _names(events, database_collation, "PortName", "PortId")
    return (
        events.groupBy("PortName", "PortId")
        .agg(
            F.count(F.lit(1)).alias("VisitCount"),
            F.count_distinct("VesselId").alias("UniqueVessels"),
            mean_as_double(F.col("DurationHours")).alias("AvgDurationHours"),
        )
        .orderBy(F.col("VisitCount").desc(), F.col("PortId").asc_nulls_last(), F.col("PortName").asc_nulls_last())
    )


def vessel_stats(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("VesselId")
        .agg(
            F.count(F.lit(1)).alias("PortVisits"),
            F.count_distinct("PortId").alias("UniquePortsVisited"),
            F.sum("DurationHours").cast(T.DecimalType(38, 2)).alias("TotalDurationHours"),
        )
        .orderBy(F.col("PortVisits").desc(), F.col("VesselId").asc_nulls_last())
    )


def daily_trend(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.to_date("StartTime").alias("EventDate"))
        .agg(
            F.count(F.lit(1)).alias("DailyEvents"),
            F.count_distinct("VesselId").alias("DailyActiveVessels"),
            F.count_distinct("PortId").alias("DailyActivePorts"),
        )
        .orderBy(F.col("EventDate").desc())
    )


def port_duration_stats(events: DataFrame) -> DataFrame:
    d = F.col("DurationHours")
    return (
        events.filter(d.isNotNull())
        .groupBy("PortName")
        .agg(
            mean_as_double(d).alias("AvgDuration"),
            F.min(d).alias("MinDuration"),
            F.max(d).alias("MaxDuration"),
            F.stddev_samp(d.cast(T.DoubleType())).alias("DurationStdDev"),
        )
        .orderBy(F.col("AvgDuration").desc(), F.col("PortName").asc_nulls_last())
    )


def frequency_band(n: Column) -> Column:
    out = None
    for upper, label in FREQUENCY_BANDS:
        out = F.when(n <= upper, F.lit(label)) if out is None else out.when(n <= upper, F.lit(label))
    return out.otherwise(F.lit(TOP_BAND))


def vessel_frequency_bands(events: DataFrame) -> DataFrame:
    per_vessel = events.groupBy("VesselId").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_vessel.groupBy(frequency_band(F.col("n")).alias("FrequencyCategory"))
        .agg(F.count(F.lit(1)).alias("VesselCount"))
        .orderBy(F.col("VesselCount").desc(), F.col("FrequencyCategory").asc())
    )


def port_view(events: DataFrame) -> DataFrame:
    return events.groupBy("PortName", "PortId").agg(
        F.count(F.lit(1)).alias("VisitCount"),
        F.count_distinct("VesselId").alias("UniqueVessels"),
        mean_as_double(F.col("DurationHours")).alias("AvgDuration"),
        F.min("StartTime").alias("FirstVisit"),
        F.max("StartTime").alias("LastVisit"),
    )


def vessel_view(events: DataFrame) -> DataFrame:
    return events.groupBy("VesselId").agg(
        F.count(F.lit(1)).alias("TotalVisits"),
        F.count_distinct("PortId").alias("PortsVisited"),
        F.sum("DurationHours").cast(T.DecimalType(38, 2)).alias("TotalDuration"),
        F.min("StartTime").alias("FirstActivity"),
        F.max("StartTime").alias("LastActivity"),
    )


def daily_view(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.to_date("StartTime").alias("EventDate"))
        .agg(
            F.count(F.lit(1)).alias("DailyEvents"),
            F.count_distinct("VesselId").alias("DailyVessels"),
            F.count_distinct("PortId").alias("DailyPorts"),
            mean_as_double(F.col("DurationHours")).alias("AvgDuration"),
        )
        .orderBy(F.col("EventDate").desc())
    )


def event_measures() -> list[Column]:
    """Dashboard event measures; NULL ports count as one more distinct port."""
    rows = F.count(F.lit(1))
    return [
        rows.alias("TotalEvents"),
        rows.alias("PortVisits"),
        rows.alias("VesselVisits"),
        mean_as_double(F.col("DurationHours")).alias("AvgDuration"),
        count_distinct_with_null(F.col("VesselId")).alias("UniqueVessels"),
        count_distinct_with_null(F.col("PortId")).alias("UniquePorts"),
    ]


def event_kpis(events: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("StartTime"), "month").alias("month")
    return events.groupBy("EventType", month).agg(*event_measures())


def event_slicers(
    events: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    event_types: list[str] | None = None,
    ports: list[str] | None = None,
    vessels: list[str] | None = None,
) -> DataFrame:
    """Dashboard slicers: UTC start date range (inclusive), event types, port ids, vessel ids."""
    day = F.to_date("StartTime")
    if date_from is not None:
        day_from = dt.date.fromisoformat(date_from)
        # Also bound the raw timestamp so the predicate reaches the Parquet scan.
        events = events.filter(F.col("StartTime") >= F.lit(dt.datetime.combine(day_from, dt.time(), dt.timezone.utc)))
        events = events.filter(day >= F.lit(day_from))
    if date_to is not None:
        day_to = dt.date.fromisoformat(date_to)
        end = dt.datetime.combine(day_to + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        events = events.filter(F.col("StartTime") < F.lit(end)).filter(day <= F.lit(day_to))
    if event_types is not None:
        events = events.filter(F.col("EventType").isin(event_types))
    if ports is not None:
        events = events.filter(F.col("PortId").isin(ports))
    if vessels is not None:
        events = events.filter(F.col("VesselId").isin(vessels))
    return events


def sliced_event_kpis(events: DataFrame, by: list[str], **slicers) -> DataFrame:
    return event_slicers(events, **slicers).groupBy(*by).agg(*event_measures())


def _since(events: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with StartTime >= as_of - days, no upper bound (later rows are kept)."""
    return in_period(events, "StartTime", parse_as_of(as_of) - dt.timedelta(days=days), None)


def recent_event_detail(events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Events since as_of - days (no upper bound) with date, hour and weekday, newest first."""
    return (
        _since(events, as_of, days)
        .select(
            "EventId",
            "EventType",
            "VesselId",
            "PortId",
            "PortName",
            "StartTime",
            "DurationHours",
            F.to_date("StartTime").alias("EventDate"),
            F.hour("StartTime").alias("EventHour"),
            F.dayofweek("StartTime").alias("DayOfWeek"),
        )
        .orderBy(F.col("StartTime").desc(), F.col("EventId").asc())
    )


def date_dimension(events: DataFrame) -> DataFrame:
    """Every UTC date from the first to the last event start."""
    bounds = events.agg(F.min(F.to_date("StartTime")).alias("lo"), F.max(F.to_date("StartTime")).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("Date")
    )
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        F.dayofmonth("Date").alias("Day"),
        F.dayofweek("Date").alias("Weekday"),
    )


def busiest_port_names(events: DataFrame, k: int = 10, database_collation: bool = False) -> DataFrame:
    events = _names(events, database_collation, "PortName")
    per_name = events.groupBy("PortName").agg(
        F.count(F.lit(1)).alias("VisitCount"),
        F.count_distinct("VesselId").alias("UniqueVessels"),
    )
    ranked = _ranked(per_name, [F.col("VisitCount").desc(), F.col("PortName").asc_nulls_last()], k)
    return ranked.select("rank_no", "PortName", "VisitCount", "UniqueVessels")


def top_ports_recent(events: DataFrame, as_of, days: int = 7, k: int = 10) -> DataFrame:
    return busiest_port_names(_since(events, as_of, days), k)


def top_ports(events: DataFrame, k: int = 10) -> DataFrame:
    return busiest_port_names(events, k)


def top_investments(insights: DataFrame, ports: DataFrame, k: int = 10) -> DataFrame:
    high = insights.filter(F.col("InvestmentPriority") == "HIGH").join(
        ports.select("PortId", "TotalTradeHours"), "PortId"
    )
    ranked = _ranked(high, [F.col("OverallScore").desc(), F.col("PortId").asc()], k)
    return ranked.select(
        "rank_no",
        "PortId",
        "PortName",
        "PortCountry",
        "TotalTradeHours",
        "InvestmentPriority",
        "OverallScore",
        "ExpectedROI",
    )


def top_vessels(vessels: DataFrame, k: int = 20) -> DataFrame:
    ranked = _ranked(vessels, [F.col("TotalPortVisits").desc(), F.col("VesselId").asc()], k)
    return ranked.select(
        "rank_no",
        "VesselId",
        "VesselName",
        "VesselFlag",
        "TotalPortVisits",
        "UniquePortsVisited",
        "MostFrequentPort",
    )


def stay_histogram(events: DataFrame, width: int = 6) -> DataFrame:
    d = F.col("DurationHours")
    visits = events.filter((F.col("EventType") == PORT_VISIT) & d.isNotNull() & (d >= 0))
    bucket = (F.floor(d / F.lit(width)) * F.lit(width)).cast(HOURS)
    return visits.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("visits"))


def activity_heatmap(events: DataFrame, degrees: int = 1) -> DataFrame:
    lat, lon = F.col("PortLatitude"), F.col("PortLongitude")
    visits = events.filter((F.col("EventType") == PORT_VISIT) & lat.isNotNull() & lon.isNotNull())

    def cell(c: Column) -> Column:
        return (F.floor(c / F.lit(degrees)) * F.lit(degrees)).cast(T.IntegerType())

    return visits.groupBy(cell(lat).alias("lat_cell"), cell(lon).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("VesselId").alias("vessels"),
    )


def data_freshness(events: DataFrame, as_of) -> DataFrame:
    now = as_of_literal(as_of)
    newest = events.agg(F.max("StartTime").alias("newest_start"), F.max("ProcessingDate").alias("newest_load"))
    return newest.select(
        "newest_start",
        "newest_load",
        hours_between(now, F.col("newest_start")).alias("start_age_hours"),
        hours_between(now, F.col("newest_load")).alias("load_age_hours"),
    )


def port_investment_map(insights: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Each scored port's latest known position (latest start with both coordinates)."""
    located = events.filter(
        F.col("PortId").isNotNull()
        & F.col("PortLatitude").isNotNull()
        & F.col("PortLongitude").isNotNull()
        & (F.col("StartTime") <= as_of_literal(as_of))
    )
    latest = located.groupBy("PortId").agg(
        F.max_by(
            F.struct(F.col("PortLatitude").alias("latitude"), F.col("PortLongitude").alias("longitude")),
            F.struct("StartTime", "EventId"),
        ).alias("pos")
    )
    return insights.join(latest, "PortId", "left").select(
        "PortId",
        "PortName",
        "PortCountry",
        F.col("pos.latitude").alias("latitude"),
        F.col("pos.longitude").alias("longitude"),
        "InvestmentPriority",
        "OverallScore",
        "ExpectedROI",
    )


def valid_port_visits(events: DataFrame) -> DataFrame:
    """Port visits fit for analysis: port id and name, vessel, start and 0 < duration <= 8760."""
    d = F.col("DurationHours")
    return events.filter(
        (F.col("EventType") == PORT_VISIT)
        & F.col("PortId").isNotNull()
        & F.col("PortName").isNotNull()
        & F.col("VesselId").isNotNull()
        & F.col("StartTime").isNotNull()
        & (d > 0)
        & (d <= 8760)
    )


def country_visit_stats(valid: DataFrame) -> DataFrame:
    d = F.col("DurationHours")
    return valid.groupBy(F.col("PortCountry").alias("port_country")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("PortId").alias("unique_ports"),
        F.count_distinct("VesselId").alias("unique_vessels"),
        mean_as_double(d).alias("avg_duration_hours"),
        F.sum(d).cast(T.DoubleType()).alias("total_duration_hours"),
    )


def port_summary_stats(valid: DataFrame, as_of) -> DataFrame:
    d = F.col("DurationHours")
    return valid.groupBy(
        F.col("PortId").alias("port_id"),
        F.col("PortName").alias("port_name"),
        F.col("PortCountry").alias("port_country"),
        F.col("PortLatitude").cast(T.DoubleType()).alias("port_latitude"),
        F.col("PortLongitude").cast(T.DoubleType()).alias("port_longitude"),
    ).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_distinct("VesselId").alias("unique_vessels"),
        mean_as_double(d).alias("avg_stay_hours"),
        F.sum(d).cast(T.DoubleType()).alias("total_trade_hours"),
        F.min("StartTime").alias("first_visit"),
        F.max("StartTime").alias("last_visit"),
        as_of_literal(as_of).alias("processing_date"),
    )


def preview_rows(df: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """A repeatable sample for run logs: the first n rows in a stated order."""
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included, sorted (NULL first)."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def port_name_variants(events: DataFrame) -> DataFrame:
    """Per port id: the name variants in use and a canonical display name.

    Variants are compared after collapsing inner white space and trimming; the
    canonical name is the most used raw spelling of the most used variant
    (ties: the least by code point).  Two grouped aggregations, both combined
    on the map side, so a hub port costs no more than any other.
    """
    named = events.filter(F.col("PortId").isNotNull() & F.col("PortName").isNotNull())
    spelled = named.groupBy("PortId", "PortName").agg(F.count(F.lit(1)).alias("n"))
    tidy = F.regexp_replace(strip_unicode(F.col("PortName")), r"\p{IsWhite_Space}+", " ")
    pick = F.struct((-F.col("n")).alias("neg_n"), F.col("PortName"))
    return spelled.groupBy("PortId").agg(
        F.min_by("PortName", pick).alias("canonical_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct(F.lower(tidy)).alias("variants_ignoring_case_and_spaces"),
        F.sum("n").alias("named_events"),
        F.sort_array(F.collect_list("PortName")).alias("names"),
    )
