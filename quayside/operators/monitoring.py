"""Run-log and quality-log monitoring: alert rows, durations, error and score counts.

A run may be logged twice as identical rows; every report counts a run once by
dropping repeated ``run_id`` values (a hash aggregation with map-side combining),
after the filters so that only the candidate rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import parse_as_of

FAILED = "Failed"
SUCCEEDED = "Succeeded"
LOW_RECORDS = 1000
SLOW_MS = 3_600_000

ALERT_COLUMNS = ["alert", "subject", "severity", "observed"]


def once_per_run(runs: DataFrame) -> DataFrame:
    """Each run once (repeated log records are identical copies)."""
    return runs.dropDuplicates(["run_id"])


def failed_run_alerts(runs: DataFrame, pipeline: str) -> DataFrame:
    failed = runs.filter((F.col("pipeline_name") == pipeline) & (F.col("status") == FAILED))
    return once_per_run(failed).select(
        "run_id",
        "pipeline_name",
        "start_time",
        "error",
        F.lit("High").alias("severity"),
        F.lit("PipelineFailureAlert").alias("alert"),
    )


def low_record_alerts(runs: DataFrame, threshold: int = LOW_RECORDS) -> DataFrame:
    low = runs.filter(F.col("records_processed") < threshold)
    return once_per_run(low).select(
        "run_id",
        "pipeline_name",
        "start_time",
        "records_processed",
        F.lit("Medium").alias("severity"),
        F.lit("LowDataVolumeAlert").alias("alert"),
    )


def slow_run_alerts(runs: DataFrame, threshold_ms: int = SLOW_MS) -> DataFrame:
    slow = runs.filter(F.col("duration_ms") > threshold_ms)
    return once_per_run(slow).select(
        "run_id",
        "pipeline_name",
        "start_time",
        "duration_ms",
        F.lit("Low").alias("severity"),
        F.lit("LongRunningPipelineAlert").alias("alert"),
    )


def run_alerts(runs: DataFrame, pipeline: str) -> DataFrame:
    """The three run alerts as (alert, run_id, pipeline_name, start_time, severity, observed)."""

    def shape(df: DataFrame, observed: Column) -> DataFrame:
        return df.select("alert", "run_id", "pipeline_name", "start_time", "severity", observed.alias("observed"))

    return (
        shape(failed_run_alerts(runs, pipeline), F.lit(None).cast(T.DoubleType()))
        .unionByName(shape(low_record_alerts(runs), F.col("records_processed").cast(T.DoubleType())))
        .unionByName(shape(slow_run_alerts(runs), F.col("duration_ms").cast(T.DoubleType())))
    )


def hourly_run_duration(runs: DataFrame, pipeline: str) -> DataFrame:
    mine = once_per_run(runs.filter(F.col("pipeline_name") == pipeline))
    return mine.groupBy(F.date_trunc("hour", "time_generated").alias("hour_start")).agg(
        F.avg(F.col("duration_ms").cast(T.DoubleType())).alias("avg_duration_ms"),
        F.count(F.lit(1)).alias("runs"),
    )


def error_counts(runs: DataFrame) -> DataFrame:
    failed = once_per_run(runs.filter(F.col("status") == FAILED))
    return failed.groupBy("error").agg(F.count(F.lit(1)).alias("failed_runs"))


def quality_score_counts(logs: DataFrame, system: str) -> DataFrame:
    mine = logs.filter(F.col("source_system") == system)
    return mine.groupBy("quality_score").agg(F.count(F.lit(1)).alias("records"))


def run_success_rate(runs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    end = parse_as_of(as_of)
    window = (F.col("start_time") > F.lit(end - dt.timedelta(hours=hours))) & (F.col("start_time") <= F.lit(end))
    recent = once_per_run(runs.filter(window))
    counts = recent.agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == SUCCEEDED).alias("succeeded")
    )
    return counts.select(
        "runs",
        "succeeded",
        F.when(F.col("runs") > 0, F.col("succeeded") * 100.0 / F.col("runs")).cast(T.DoubleType()).alias(
            "success_rate_percent"
        ),
    )


def record_volume_trend(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    end = parse_as_of(as_of)
    window = (F.col("start_time") >= F.lit(end - dt.timedelta(days=days))) & (F.col("start_time") < F.lit(end))
    recent = once_per_run(runs.filter(window))
    return recent.groupBy(F.to_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("records_processed"), F.lit(0).cast(T.LongType())).alias("records"),
    )


def recent_runs(runs: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("start_time").desc(), F.col("run_id").asc()]
    top = once_per_run(runs).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank_no"),
        "run_id",
        "pipeline_name",
        "start_time",
        "status",
        "duration_ms",
        "records_processed",
    )


def alert_digest(run_alert_rows: DataFrame, price_alert_rows: DataFrame, volume_drop_rows: DataFrame) -> DataFrame:
    """One list of alerts: (alert, subject, severity, observed)."""
    runs = run_alert_rows.select("alert", F.col("run_id").alias("subject"), "severity", "observed")
    prices = price_alert_rows.select(
        "alert",
        F.concat(F.col("Source_Path"), F.lit("#"), F.col("Source_Row").cast(T.StringType())).alias("subject"),
        "severity",
        F.col("Price_Change_Percent").cast(T.DoubleType()).alias("observed"),
    )
    drops = volume_drop_rows.select(
        F.lit("VolumeDropAlert").alias("alert"),
        F.concat(F.col("Category"), F.lit("|"), F.col("Market")).alias("subject"),
        "severity",
        F.col("volume_ratio").alias("observed"),
    )
    return runs.unionByName(prices).unionByName(drops)
