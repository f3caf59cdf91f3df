"""DuckDB reference SQL for the log streams: the final tables after all records arrived."""

from __future__ import annotations

from quayside.plans.monitoring_runs_sql import RUNS
from quayside.plans.sql_helpers import utc

STREAMING_RUN_ALERTS_SQL = f"""
SELECT 'PipelineFailureAlert' AS alert, run_id, pipeline_name, start_time, 'High' AS severity,
       CAST(NULL AS DOUBLE) AS observed
FROM {RUNS} WHERE pipeline_name = 'ExportStatsDaily' AND status = 'Failed'
UNION ALL
SELECT 'LowDataVolumeAlert', run_id, pipeline_name, start_time, 'Medium', CAST(records_processed AS DOUBLE)
FROM {RUNS} WHERE records_processed < 1000
UNION ALL
SELECT 'LongRunningPipelineAlert', run_id, pipeline_name, start_time, 'Low', CAST(duration_ms AS DOUBLE)
FROM {RUNS} WHERE duration_ms > 3600000"""

STREAMING_QUALITY_COUNTS_SQL = f"""
SELECT source_system, timezone('UTC', date_trunc('hour', {utc('logged_at')})) AS hour_start, count(*) AS records,
       avg(CAST(quality_score AS DOUBLE)) AS avg_score
FROM quality_log GROUP BY 1, 2"""
