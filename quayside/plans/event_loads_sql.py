"""DuckDB reference SQL for the event load jobs, over views ``event_feed`` and ``event_fact``."""

from __future__ import annotations

from quayside.plans.sql_helpers import tstz

LOAD_AS_OF = tstz("2025-01-01 00:00:00")
STRICT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"


def _strict(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {STRICT}) "
        f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ')) END"
    )


def _filled() -> str:
    start, end = _strict("start"), _strict('"end"')
    return f"coalesce(duration_hours, (epoch_us({end}) - epoch_us({start})) / 3600000000.0)"


def _round_like_spark(expr: str, scale: int, precision: int = 18) -> str:
    # Spark rounds a double half up from its shortest decimal form.
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,12)), {scale}) AS DECIMAL({precision},{scale}))"


NORMALIZED = f"""
SELECT event_id AS EventId, event_type AS EventType, vessel.id AS VesselId, vessel.name AS VesselName,
       vessel.flag AS VesselFlag, vessel.vessel_class AS VesselClass, port.id AS PortId, port.name AS PortName,
       port.country AS PortCountry,
       CASE WHEN len(port.coordinates) >= 2 THEN CAST(port.coordinates[2] AS DECIMAL(18,6)) END AS PortLatitude,
       CASE WHEN len(port.coordinates) >= 2 THEN CAST(port.coordinates[1] AS DECIMAL(18,6)) END AS PortLongitude,
       {_strict('start')} AS StartTime, {_strict('"end"')} AS EndTime,
       {_round_like_spark(_filled(), 2)} AS DurationHours,
       file_name, position, delivered_at
FROM event_feed"""

_ROW_OK = """EventId IS NOT NULL AND EventType IS NOT NULL AND VesselId IS NOT NULL AND StartTime IS NOT NULL
  AND coalesce(length(EventId) <= 100, true) AND coalesce(length(EventType) <= 50, true)
  AND coalesce(length(VesselId) <= 100, true) AND coalesce(length(VesselName) <= 200, true)
  AND coalesce(length(VesselFlag) <= 10, true) AND coalesce(length(VesselClass) <= 100, true)
  AND coalesce(length(PortId) <= 100, true) AND coalesce(length(PortName) <= 200, true)
  AND coalesce(length(PortCountry) <= 100, true)"""

EVENT_CONSTRAINT_CHECK_SQL = f"""
WITH n AS ({NORMALIZED}),
d AS (SELECT EventId FROM n WHERE EventId IS NOT NULL GROUP BY EventId
      HAVING count(DISTINCT (file_name, position)) > 1),
r AS (
  SELECT n.file_name, n.position, n.EventId,
         list_filter([
           CASE WHEN n.EventId IS NULL THEN 'null_event_id' END,
           CASE WHEN n.EventType IS NULL THEN 'null_event_type' END,
           CASE WHEN n.VesselId IS NULL THEN 'null_vessel_id' END,
           CASE WHEN n.StartTime IS NULL THEN 'null_start_time' END,
           CASE WHEN length(n.EventId) > 100 THEN 'too_long:EventId' END,
           CASE WHEN length(n.EventType) > 50 THEN 'too_long:EventType' END,
           CASE WHEN length(n.VesselId) > 100 THEN 'too_long:VesselId' END,
           CASE WHEN length(n.VesselName) > 200 THEN 'too_long:VesselName' END,
           CASE WHEN length(n.VesselFlag) > 10 THEN 'too_long:VesselFlag' END,
           CASE WHEN length(n.VesselClass) > 100 THEN 'too_long:VesselClass' END,
           CASE WHEN length(n.PortId) > 100 THEN 'too_long:PortId' END,
           CASE WHEN length(n.PortName) > 200 THEN 'too_long:PortName' END,
           CASE WHEN length(n.PortCountry) > 100 THEN 'too_long:PortCountry' END,
           CASE WHEN d.EventId IS NOT NULL THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS reasons
  FROM n LEFT JOIN d ON n.EventId = d.EventId)
SELECT * FROM r WHERE len(reasons) > 0"""

PROCESSED = f"""
SELECT event_id, event_type, vessel.id AS vessel_id, vessel.ssvid AS vessel_ssvid, vessel.name AS vessel_name,
       vessel.flag AS vessel_flag, vessel.vessel_class AS vessel_class, port.id AS port_id, port.name AS port_name,
       port.country AS port_country, {_strict('start')} AS start_time, {_strict('"end"')} AS end_time,
       CAST({_filled()} AS DOUBLE) AS duration_hours,
       CASE WHEN len(port.coordinates) >= 2 THEN port.coordinates[1] END AS port_longitude,
       CASE WHEN len(port.coordinates) >= 2 THEN port.coordinates[2] END AS port_latitude,
       {LOAD_AS_OF} AS processing_date
FROM event_feed"""

_SCOPED = f"""
SELECT 'all' AS scope, * FROM ({PROCESSED})
UNION ALL SELECT 'port_visits' AS scope, * FROM ({PROCESSED}) WHERE event_type = 'port_visit'"""

EVENT_NULL_PROFILE_SQL = f"""
WITH s AS ({_SCOPED}),
c AS (SELECT scope, count(*) AS rows,
             count(*) FILTER (WHERE event_id IS NULL) AS event_id,
             count(*) FILTER (WHERE event_type IS NULL) AS event_type,
             count(*) FILTER (WHERE vessel_id IS NULL) AS vessel_id,
             count(*) FILTER (WHERE start_time IS NULL) AS start_time,
             count(*) FILTER (WHERE port_id IS NULL) AS port_id
      FROM s GROUP BY scope),
u AS (UNPIVOT c ON event_id, event_type, vessel_id, start_time, port_id INTO NAME field VALUE null_count)
SELECT scope, field, rows, null_count, null_count * 100.0 / rows AS null_percent FROM u"""

EVENT_QUALITY_COUNTS_SQL = f"""
WITH s AS ({_SCOPED})
SELECT scope, count(*) AS rows, count(*) FILTER (WHERE port_id IS NOT NULL) AS rows_with_port,
       count(*) FILTER (WHERE duration_hours IS NULL OR duration_hours <= 0 OR duration_hours > 8760)
         AS invalid_durations,
       count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS distinct_events,
       count(DISTINCT vessel_id) + max(CASE WHEN vessel_id IS NULL THEN 1 ELSE 0 END) AS distinct_vessels,
       count(DISTINCT port_id) AS distinct_ports
FROM s GROUP BY scope"""

_VALID = """event_type = 'port_visit' AND port_id IS NOT NULL AND port_name IS NOT NULL AND vessel_id IS NOT NULL
  AND start_time IS NOT NULL AND duration_hours > 0 AND duration_hours <= 8760"""

PROCESSING_REPORT_SQL = f"""
WITH p AS ({PROCESSED})
SELECT {LOAD_AS_OF} AS processing_date, count(*) AS total_events_processed,
       count(*) FILTER (WHERE {_VALID}) AS port_visits_processed,
       count(DISTINCT vessel_id) + max(CASE WHEN vessel_id IS NULL THEN 1 ELSE 0 END) AS unique_vessels,
       count(DISTINCT CASE WHEN {_VALID} THEN port_id END) AS unique_ports,
       count(DISTINCT CASE WHEN {_VALID} THEN port_country END) AS unique_countries,
       min(start_time) AS earliest_event, max(start_time) AS latest_event,
       CASE WHEN count(*) FILTER (WHERE event_type = 'port_visit') > 0
            THEN count(*) FILTER (WHERE {_VALID}) * 100.0 / count(*) FILTER (WHERE event_type = 'port_visit')
            ELSE 0.0 END AS valid_port_visits_percentage
FROM p"""

LATEST_DELIVERY_FILE_SQL = """
SELECT file_name, max(delivered_at) AS delivered_at, count(*) AS row_count
FROM event_feed GROUP BY file_name ORDER BY delivered_at DESC, file_name DESC LIMIT 1"""

EVENT_DIRECT_APPEND_SQL = f"""
SELECT event_id AS EventId, event_type AS EventType, vessel.id AS VesselId, port.id AS PortId,
       port.name AS PortName, {_strict('start')} AS StartTime,
       {_round_like_spark('duration_hours', 4)} AS DurationHours
FROM event_feed"""

PROCESSED_EVENTS_CSV_SQL = PROCESSED

RAW_JSON_LANDING_SQL = """
SELECT 'fishing_events_' || strftime(timezone('UTC', delivered_at), '%Y%m%d_%H%M%S') || '.json' AS landed_file,
       CAST(row_number() OVER (PARTITION BY date_trunc('second', delivered_at) ORDER BY file_name, position) - 1
            AS INTEGER) AS element,
       event_id, event_type, vessel, port, start, "end", duration_hours
FROM event_feed"""


def _merge(batch: str, as_of: str) -> str:
    """The fact after merging ``batch`` (one row per EventId) with run time ``as_of``."""
    cols = [
        "EventType", "VesselId", "VesselName", "VesselFlag", "VesselClass", "PortId", "PortName",
        "PortCountry", "PortLatitude", "PortLongitude", "StartTime", "EndTime", "DurationHours",
    ]
    taken = ", ".join(f"CASE WHEN b.EventId IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in cols)
    plain = ", ".join(cols)
    return f"""
WITH b AS ({batch}),
top AS (SELECT coalesce(max(Id), 0) AS m FROM event_fact)
SELECT t.Id, t.EventId, {taken},
       CASE WHEN b.EventId IS NOT NULL THEN {as_of} ELSE t.ProcessingDate END AS ProcessingDate, t.CreatedDate
FROM event_fact t LEFT JOIN b ON t.EventId = b.EventId
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY n.EventId) AS Id, n.EventId, {plain.replace('EventType', 'n.EventType')},
       {as_of} AS ProcessingDate, {as_of} AS CreatedDate
FROM (SELECT * FROM b WHERE EventId NOT IN (SELECT EventId FROM event_fact)) n, top"""


_LATEST = f"""
SELECT * EXCLUDE (rn, file_name, position, delivered_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, file_name DESC, position DESC) AS rn
  FROM ({NORMALIZED}) WHERE {_ROW_OK}) WHERE rn = 1"""

EVENT_BATCH_LOAD_SQL = _merge(_LATEST, LOAD_AS_OF)

_LAST_DAY = f"""
SELECT * EXCLUDE (rn, file_name, position, delivered_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, file_name DESC, position DESC) AS rn
  FROM ({NORMALIZED})
  WHERE CAST(timezone('UTC', delivered_at) AS DATE)
        = (SELECT CAST(timezone('UTC', max(delivered_at)) AS DATE) FROM event_feed)
    AND {_ROW_OK}) WHERE rn = 1"""

EVENT_UPSERT_SQL = _merge(
    _LAST_DAY,
    f"""(SELECT max(delivered_at) FROM event_feed WHERE CAST(timezone('UTC', delivered_at) AS DATE)
        = (SELECT CAST(timezone('UTC', max(delivered_at)) AS DATE) FROM event_feed))""",
)

EVENT_BATCH_LOAD_LITE_SQL = f"""
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at, file_name, position) AS rn
    FROM ({NORMALIZED}) WHERE {_ROW_OK}) WHERE rn = 1),
top AS (SELECT coalesce(max(Id), 0) AS m FROM event_fact)
SELECT * FROM event_fact
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY e.EventId), e.EventId, e.EventType, e.VesselId, NULL, NULL, NULL,
       e.PortId, e.PortName, NULL, NULL, NULL, e.StartTime, NULL, e.DurationHours, {LOAD_AS_OF}, {LOAD_AS_OF}
FROM e, top WHERE e.EventId NOT IN (SELECT EventId FROM event_fact)"""

PORT_VISIT_DATASET_SQL = f"""
SELECT *, strftime(timezone('UTC', start_time), '%Y-%m-%d') AS visit_date, strftime(timezone('UTC', start_time), '%Y-%m') AS visit_month,
       CAST(year(timezone('UTC', start_time)) AS INTEGER) AS visit_year, duration_hours / 24 AS duration_days
FROM ({PROCESSED}) WHERE {_VALID}"""

_COMPARED = [
    "EventType", "VesselId", "VesselName", "VesselFlag", "VesselClass", "PortId", "PortName", "PortCountry",
    "PortLatitude", "PortLongitude", "StartTime", "EndTime", "DurationHours",
]
_DIFFERENCES = ", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _COMPARED)

LOAD_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY delivered_at DESC, file_name DESC, position DESC) AS rn
    FROM ({NORMALIZED}) WHERE {_ROW_OK}) WHERE rn = 1),
j AS (
  SELECT d.EventId, f.EventId IS NULL AS missing, list_filter([{_DIFFERENCES}], lambda x: x IS NOT NULL) AS differ, d.delivered_at, d.file_name
  FROM d LEFT JOIN event_fact f ON d.EventId = f.EventId)
SELECT EventId, CASE WHEN missing THEN 'missing' ELSE 'stale' END AS status, CASE WHEN missing THEN [] ELSE differ END AS changed, delivered_at, file_name
FROM j WHERE missing OR len(differ) > 0"""

REST_EVENT_FETCH_SQL = """
SELECT event_id, event_type, vessel, port, start, "end", duration_hours, substr(start, 1, 10) AS slice_start,
       CAST((row_number() OVER (PARTITION BY substr(start, 1, 10) ORDER BY file_name, position) - 1) // 1000 * 1000 AS INTEGER) AS page_offset
FROM (SELECT DISTINCT ON (file_name, position) * FROM event_feed)
WHERE lower(event_type) IN ('port_visit', 'fishing') AND regexp_matches(start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND substr(start, 1, 10) >= '2024-10-01' AND substr(start, 1, 10) < '2025-01-01'"""

REST_STATS_FETCH_SQL = """
WITH a AS (
  SELECT received_at, body FROM stats_responses
  WHERE status = 200 AND list_sort(CAST(request->'$.confidences' AS VARCHAR[])) = ['3', '4'] AND request->>'$.startDate' = '2023-01-01'
    AND CAST(request->'$.datasets' AS VARCHAR[]) = ['port-visits-events:latest']
    AND request->>'$.endDate' = '2025-01-01' AND request->>'$.timeseriesInterval' = 'DAY'
  ORDER BY received_at DESC, response_id DESC LIMIT 1)
SELECT CAST(p->>'$.date' AS DATE) AS date, CAST(p->>'$.value' AS BIGINT) AS value,
       CAST(body->>'$.numEvents' AS BIGINT) AS numEvents, CAST(body->>'$.numVessels' AS BIGINT) AS numVessels, received_at
FROM (SELECT *, unnest(CAST(body->'$.timeseries' AS JSON[])) AS p FROM a)"""
