"""DuckDB reference SQL for the monitoring jobs, over views ``pipeline_runs`` and ``quality_log``."""

from __future__ import annotations

from quayside.plans.export_runs_sql import EXPORT_FACT
from quayside.plans.sql_helpers import tstz, utc

RUNS = "(SELECT DISTINCT * FROM pipeline_runs)"
MONITOR_AS_OF = tstz("2024-06-30 00:00:00")

FAILED_RUN_ALERTS_SQL = f"""
SELECT run_id, pipeline_name, start_time, error, 'High' AS severity, 'PipelineFailureAlert' AS alert
FROM {RUNS} WHERE pipeline_name = 'ExportStatsDaily' AND status = 'Failed'"""

LOW_RECORD_ALERTS_SQL = f"""
SELECT run_id, pipeline_name, start_time, records_processed, 'Medium' AS severity, 'LowDataVolumeAlert' AS alert
FROM {RUNS} WHERE records_processed < 1000"""

SLOW_RUN_ALERTS_SQL = f"""
SELECT run_id, pipeline_name, start_time, duration_ms, 'Low' AS severity, 'LongRunningPipelineAlert' AS alert
FROM {RUNS} WHERE duration_ms > 3600000"""

HOURLY_RUN_DURATION_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', {utc('time_generated')})) AS hour_start,
       avg(CAST(duration_ms AS DOUBLE)) AS avg_duration_ms, count(*) AS runs
FROM {RUNS} WHERE pipeline_name = 'ExportStatsDaily' GROUP BY 1"""

ERROR_COUNTS_SQL = f"""
SELECT error, count(*) AS failed_runs FROM {RUNS} WHERE status = 'Failed' GROUP BY error"""

QUALITY_SCORE_COUNTS_SQL = """
SELECT quality_score, count(*) AS records FROM quality_log WHERE source_system = 'export-sheets'
GROUP BY quality_score"""

RUN_SUCCESS_RATE_SQL = f"""
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'Succeeded') * 100.0 / count(*) END
         AS success_rate_percent
FROM {RUNS} WHERE start_time > {MONITOR_AS_OF} - INTERVAL 24 HOUR AND start_time <= {MONITOR_AS_OF}"""

RECORD_VOLUME_TREND_SQL = f"""
SELECT CAST({utc('start_time')} AS DATE) AS run_date, count(*) AS runs,
       coalesce(sum(records_processed), 0) AS records
FROM {RUNS} WHERE start_time >= {MONITOR_AS_OF} - INTERVAL 7 DAY AND start_time < {MONITOR_AS_OF}
GROUP BY 1"""

RECENT_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, run_id) AS INTEGER) AS rank_no,
       run_id, pipeline_name, start_time, status, duration_ms, records_processed
FROM {RUNS} ORDER BY start_time DESC, run_id LIMIT 20"""

ALERT_DIGEST_SQL = f"""
SELECT 'PipelineFailureAlert' AS alert, run_id AS subject, 'High' AS severity, CAST(NULL AS DOUBLE) AS observed
FROM {RUNS} WHERE pipeline_name = 'ExportStatsDaily' AND status = 'Failed'
UNION ALL
SELECT 'LowDataVolumeAlert', run_id, 'Medium', CAST(records_processed AS DOUBLE)
FROM {RUNS} WHERE records_processed < 1000
UNION ALL
SELECT 'LongRunningPipelineAlert', run_id, 'Low', CAST(duration_ms AS DOUBLE)
FROM {RUNS} WHERE duration_ms > 3600000
UNION ALL
SELECT 'PriceChangeAlert', Source_Path || '#' || CAST(Source_Row AS VARCHAR), 'Medium',
       CAST(Price_Change_Percent AS DOUBLE)
FROM ({EXPORT_FACT}) WHERE Price_Change_Percent > 20
UNION ALL
SELECT 'VolumeDropAlert', Category || '|' || Market, 'Medium', CAST(c AS DOUBLE) / CAST(p AS DOUBLE)
FROM (SELECT Category, Market, sum(Current_Week_Volume) AS c, sum(Previous_Year_Volume) AS p
      FROM ({EXPORT_FACT}) GROUP BY Category, Market)
WHERE p <> 0 AND c < 0.8 * p"""
