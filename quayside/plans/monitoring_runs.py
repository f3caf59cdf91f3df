"""Monitoring jobs over the run log (``pipeline_runs``) and quality log (``quality_log``) of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import exports as ex
from quayside.operators import monitoring as mon
from quayside.plans import defaults as D
from quayside.plans.export_runs import export_fact
from quayside.schemas import PIPELINE_RUNS, QUALITY_LOG
from quayside.session import use_utc


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(PIPELINE_RUNS).parquet(f"{folder.rstrip('/')}/pipeline_runs.parquet")


def _quality(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(QUALITY_LOG).parquet(f"{folder.rstrip('/')}/quality_log.parquet")


def failed_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High-severity alert for each failed run of the export pipeline."""
    return mon.failed_run_alerts(_runs(spark, folder), D.EXPORT_PIPELINE)


def low_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Medium-severity alert for each run with fewer than 1,000 records."""
    return mon.low_record_alerts(_runs(spark, folder))


def slow_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Low-severity alert for each run longer than one hour."""
    return mon.slow_run_alerts(_runs(spark, folder))


def hourly_run_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean export-pipeline run duration per hour of log time."""
    return mon.hourly_run_duration(_runs(spark, folder), D.EXPORT_PIPELINE)


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per error message."""
    return mon.error_counts(_runs(spark, folder))


def quality_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality records per score for the monitored source system."""
    return mon.quality_score_counts(_quality(spark, folder), D.QUALITY_SOURCE)


def run_success_rate(spark: SparkSession, folder: str, as_of=D.MONITOR_AS_OF) -> DataFrame:
    """Share of runs that succeeded in the 24 hours before the run time."""
    return mon.run_success_rate(_runs(spark, folder), as_of)


def record_volume_trend(spark: SparkSession, folder: str, as_of=D.MONITOR_AS_OF) -> DataFrame:
    """Records processed per day over the seven days before the run time."""
    return mon.record_volume_trend(_runs(spark, folder), as_of)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recently started runs."""
    return mon.recent_runs(_runs(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts of a check: failed, low-volume and slow runs, price rises and volume drops."""
    exports = export_fact(spark, folder)
    return mon.alert_digest(
        mon.run_alerts(_runs(spark, folder), D.EXPORT_PIPELINE),
        ex.price_alerts(exports),
        ex.volume_drop_alerts(exports, ["Category", "Market"]),
    )
