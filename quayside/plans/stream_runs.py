"""Streaming jobs over the run log and quality log of a folder, run to completion.

Each call starts a fresh stream (its own checkpoint and target under the
shared folder), processes everything available and returns the final table.
A deployment passes fixed checkpoint and target locations instead and keeps
the stream running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import defaults as D
from quayside.session import shared_dir, use_utc, warehouse_dir
from quayside.sources.warehouse import Warehouse
from quayside.streaming import log_streams


def _run_dirs(spark: SparkSession, name: str) -> tuple[Warehouse, str, str]:
    use_utc(spark)
    run = uuid.uuid4().hex
    return Warehouse(spark, warehouse_dir(spark)), f"streams/{name}/{run}", f"{shared_dir(spark)}/streams/{name}/{run}"


def streaming_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run alerts raised as run records arrive, each (alert, run) once."""
    store, table, checkpoint = _run_dirs(spark, "run_alerts")
    query = log_streams.stream_run_alerts(
        spark, f"{folder.rstrip('/')}/pipeline_runs.parquet", store, table, D.EXPORT_PIPELINE, checkpoint
    )
    query.awaitTermination()
    return spark.read.schema(log_streams.ALERTS).parquet(store.path(table))


def streaming_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts and mean score per source system and hour."""
    store, table, checkpoint = _run_dirs(spark, "quality_counts")
    query = log_streams.stream_quality_counts(spark, f"{folder.rstrip('/')}/quality_log.parquet", store, table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(store.path(table))
