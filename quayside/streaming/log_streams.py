"""Streams over the run log and the quality log.

* ``stream_run_alerts``: alerts are raised as run records arrive.  The alert
  table itself is the de-duplication state: each micro-batch appends only the
  (alert, run_id) pairs not yet in it, so a run logged twice, or again days
  later, or a batch replayed after a restart, never produces a second alert.
* ``stream_quality_counts``: a running aggregate per (source system, hour);
  no watermark, so late records still update their hour.  The state holds one
  row per group (systems x hours) and the complete result replaces the target
  table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import monitoring as mon
from quayside.schemas import PIPELINE_RUNS, QUALITY_LOG
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sources import log_stream

ALERTS = T.StructType(
    [
        T.StructField("alert", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed", T.DoubleType()),
    ]
)


def stream_run_alerts(
    spark: SparkSession,
    runs_path: str,
    store: Warehouse,
    table: str,
    pipeline: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    target = store.path(table)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        candidates = mon.run_alerts(batch, pipeline)
        if store.exists(target):
            seen = spark.read.schema(ALERTS).parquet(target).select("alert", "run_id")
            candidates = candidates.join(seen, ["alert", "run_id"], "left_anti")
        candidates.select(*ALERTS.fieldNames()).write.mode("append").parquet(target)

    writer = (
        log_stream(spark, runs_path, PIPELINE_RUNS, files_per_batch)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quality_counts_by_hour(logs: DataFrame) -> DataFrame:
    return logs.groupBy("source_system", F.date_trunc("hour", "logged_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("quality_score").cast(T.DoubleType())).alias("avg_score"),
    )


def stream_quality_counts(
    spark: SparkSession,
    logs_path: str,
    store: Warehouse,
    table: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(store.path(table))

    counts = quality_counts_by_hour(log_stream(spark, logs_path, QUALITY_LOG, files_per_batch))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
