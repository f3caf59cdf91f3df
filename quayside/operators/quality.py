"""Data-quality profiles of processed events.

Each profile is one global aggregate over the batch (a single pass, partial
aggregates combined on the map side), reshaped into rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import as_of_literal, count_distinct_with_null

PROFILED_FIELDS = ["event_id", "event_type", "vessel_id", "start_time", "port_id"]
PORT_VISIT = "port_visit"
MAX_STAY_HOURS = 8760


def _scopes(events: DataFrame) -> DataFrame:
    """Each row once under scope 'all' and once more under 'port_visits' when it is a visit."""
    scopes = F.when(
        F.col("event_type") == PORT_VISIT, F.array(F.lit("all"), F.lit("port_visits"))
    ).otherwise(F.array(F.lit("all")))
    return events.withColumn("scope", F.explode(scopes))


def null_profile(events: DataFrame, fields: list[str] = PROFILED_FIELDS) -> DataFrame:
    """NULL count and percentage per scope and field; absent fields are skipped."""
    present = [f for f in fields if f in events.columns]
    counts = _scopes(events).groupBy("scope").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f).isNull()).alias(f) for f in present],
    )
    stacked = counts.select(
        "scope",
        "rows",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("null_count")) for f in present])).alias(
            "p"
        ),
    )
    return stacked.select(
        "scope",
        "p.field",
        "rows",
        "p.null_count",
        (F.col("p.null_count") / F.col("rows") * 100).cast(T.DoubleType()).alias("null_percent"),
    )


def invalid_duration(d: Column) -> Column:
    return d.isNull() | (d <= 0) | (d > MAX_STAY_HOURS)


def quality_counts(events: DataFrame) -> DataFrame:
    """Per scope: rows, rows with a port, invalid durations, distinct events, vessels and ports."""
    return _scopes(events).groupBy("scope").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("port_id").isNotNull()).alias("rows_with_port"),
        F.count_if(invalid_duration(F.col("duration_hours"))).alias("invalid_durations"),
        count_distinct_with_null(F.col("event_id")).alias("distinct_events"),
        count_distinct_with_null(F.col("vessel_id")).alias("distinct_vessels"),
        F.count_distinct("port_id").alias("distinct_ports"),
    )


def is_valid_visit() -> Column:
    d = F.col("duration_hours")
    return (
        (F.col("event_type") == PORT_VISIT)
        & F.col("port_id").isNotNull()
        & F.col("port_name").isNotNull()
        & F.col("vessel_id").isNotNull()
        & F.col("start_time").isNotNull()
        & (d > 0)
        & (d <= MAX_STAY_HOURS)
    )


def processing_report(events: DataFrame, as_of) -> DataFrame:
    """One-row run report of a processed batch."""
    valid = is_valid_visit()
    visits = F.count_if(F.col("event_type") == PORT_VISIT)
    valid_n = F.count_if(valid)
    return events.agg(
        as_of_literal(as_of).alias("processing_date"),
        F.count(F.lit(1)).alias("total_events_processed"),
        valid_n.alias("port_visits_processed"),
        count_distinct_with_null(F.col("vessel_id")).alias("unique_vessels"),
        F.count_distinct(F.when(valid, F.col("port_id"))).alias("unique_ports"),
        F.count_distinct(F.when(valid, F.col("port_country"))).alias("unique_countries"),
        F.min("start_time").alias("earliest_event"),
        F.max("start_time").alias("latest_event"),
        F.when(visits > 0, valid_n / visits * 100).otherwise(F.lit(0.0)).cast(T.DoubleType()).alias(
            "valid_port_visits_percentage"
        ),
    )
