"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse event table, in its declared column order."""
    return read_table(spark, folder, "event_fact").select(*schemas.FACT_COLUMNS)


def event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened event deliveries with their file name, position and landing time."""
    return read_table(spark, folder, "event_feed").select(*schemas.EVENT_FEED.fieldNames())


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows").select(*schemas.SHEET_ROWS.fieldNames())


def export_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_pages")


def pipeline_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pipeline_runs").select(*schemas.PIPELINE_RUNS.fieldNames())


def quality_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_log").select(*schemas.QUALITY_LOG.fieldNames())
