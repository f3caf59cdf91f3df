"""DuckDB reference SQL for the event reports, over a view named ``event_fact``.

Each constant states what the job of the same name returns with its default
run parameters; the tests compare the Spark result with it.
"""

from __future__ import annotations

from quayside.plans.sql_helpers import exact_mean_double, half_up_mean, tstz, utc

AS_OF = tstz("2024-10-31 00:00:00")
PERIOD_START = tstz("2024-10-01 00:00:00")
PREVIOUS_AS_OF = tstz("2024-09-30 00:00:00")
PREVIOUS_PERIOD_START = tstz("2024-08-31 00:00:00")


def _port_analysis(as_of: str, start: str) -> str:
    return f"""
SELECT PortId, max(PortName) AS PortName, max(PortCountry) AS PortCountry,
       count(*) AS PortVisitCount,
       {half_up_mean('DurationHours')} AS AvgStayHours,
       CAST(sum(DurationHours) AS DECIMAL(18,2)) AS TotalTradeHours,
       count(DISTINCT VesselId) AS PortVessels,
       {start} AS AnalysisPeriodStart, {as_of} AS AnalysisPeriodEnd, {as_of} AS ProcessingDate
FROM event_fact
WHERE EventType = 'port_visit' AND PortId IS NOT NULL AND DurationHours > 0
  AND StartTime BETWEEN {start} AND {as_of}
GROUP BY PortId"""


def _band_at_least(value: str, top: str) -> str:
    return (
        f"CASE WHEN {value} >= 0.8 * {top} THEN 100 WHEN {value} >= 0.6 * {top} THEN 80 "
        f"WHEN {value} >= 0.4 * {top} THEN 60 WHEN {value} >= 0.2 * {top} THEN 40 ELSE 20 END"
    )


def _insights(as_of: str, start: str, lite: bool = False) -> str:
    if lite:
        growth = _band_at_least("PortVessels", "mv")
        high = "Priority investment in port infrastructure and cold chain facilities"
    else:
        growth = (
            "CASE WHEN PortVessels >= 0.8 * mv AND PortVisitCount >= 0.8 * mc THEN 100 "
            "WHEN PortVessels >= 0.6 * mv AND PortVisitCount >= 0.6 * mc THEN 80 "
            "WHEN PortVessels >= 0.4 * mv AND PortVisitCount >= 0.4 * mc THEN 60 "
            "WHEN PortVessels >= 0.2 * mv AND PortVisitCount >= 0.2 * mc THEN 40 ELSE 20 END"
        )
        high = "Priority investment in port infrastructure, cold chain facilities, and logistics optimization"
    return f"""
WITH pva AS ({_port_analysis(as_of, start)}),
ext AS (SELECT max(TotalTradeHours) AS mh, min(AvgStayHours) AS ms, max(PortVessels) AS mv,
               max(PortVisitCount) AS mc FROM pva),
banded AS (
  SELECT PortId, PortName, PortCountry,
         {_band_at_least('TotalTradeHours', 'mh')} AS t,
         CASE WHEN AvgStayHours <= 1.2 * ms THEN 100 WHEN AvgStayHours <= 1.5 * ms THEN 80
              WHEN AvgStayHours <= 2.0 * ms THEN 60 WHEN AvgStayHours <= 3.0 * ms THEN 40 ELSE 20 END AS e,
         {growth} AS g
  FROM pva, ext),
scored AS (SELECT *, CAST(0.4 * t + 0.3 * e + 0.3 * g AS DECIMAL(5,2)) AS s FROM banded),
prio AS (SELECT *, CASE WHEN s >= 80 THEN 'HIGH' WHEN s >= 60 THEN 'MEDIUM' ELSE 'LOW' END AS p FROM scored)
SELECT PortId, PortName, PortCountry,
       CAST(t AS DECIMAL(5,2)) AS TradeVolumeScore, CAST(e AS DECIMAL(5,2)) AS EfficiencyScore,
       CAST(g AS DECIMAL(5,2)) AS GrowthPotentialScore, s AS OverallScore, p AS InvestmentPriority,
       CASE p WHEN 'HIGH' THEN '{high}'
              WHEN 'MEDIUM' THEN 'Consider investment in specialized facilities and operational improvements'
              ELSE 'Monitor for future opportunities, focus on cost-effective improvements' END
         AS RecommendedInvestment,
       CAST(CASE p WHEN 'HIGH' THEN 15 + 0.5 * (s - 80) WHEN 'MEDIUM' THEN 8 + 0.35 * (s - 60)
                   ELSE 3 + 0.08 * s END AS DECIMAL(5,2)) AS ExpectedROI,
       {as_of} AS ProcessingDate
FROM prio"""


def _vessel_summary(as_of: str, start: str) -> str:
    visit_hours = "CASE WHEN EventType = 'port_visit' THEN DurationHours END"
    return f"""
WITH p AS (SELECT * FROM event_fact WHERE StartTime BETWEEN {start} AND {as_of}),
fav AS (
  SELECT VesselId, PortName,
         row_number() OVER (PARTITION BY VesselId ORDER BY count(*) DESC, PortName IS NULL, PortName) AS rn
  FROM p WHERE EventType = 'port_visit' GROUP BY VesselId, PortName),
agg AS (
  SELECT VesselId, max(VesselName) AS VesselName, max(VesselFlag) AS VesselFlag, max(VesselClass) AS VesselClass,
         count(*) FILTER (WHERE EventType = 'port_visit') AS TotalPortVisits,
         count(DISTINCT CASE WHEN EventType = 'port_visit' THEN PortId END) AS UniquePortsVisited,
         count(*) FILTER (WHERE EventType = 'fishing') AS TotalFishingEvents,
         {half_up_mean(visit_hours)} AS AvgPortStayHours,
         CAST(sum(DurationHours) AS DECIMAL(18,2)) AS TotalActivityHours
  FROM p GROUP BY VesselId)
SELECT agg.*, fav.PortName AS MostFrequentPort, {as_of} AS ProcessingDate
FROM agg LEFT JOIN fav ON agg.VesselId = fav.VesselId AND fav.rn = 1"""


PORT_VISIT_ANALYSIS_SQL = _port_analysis(AS_OF, PERIOD_START)
INVESTMENT_INSIGHTS_SQL = _insights(AS_OF, PERIOD_START)
INVESTMENT_INSIGHTS_LITE_SQL = _insights(AS_OF, PERIOD_START, lite=True)
VESSEL_ACTIVITY_SUMMARY_SQL = _vessel_summary(AS_OF, PERIOD_START)

COUNTRY_TRADE_SUMMARY_SQL = f"""
WITH c AS (
  SELECT PortCountry AS Country, count(DISTINCT PortId) AS TotalPorts, count(*) AS TotalPortVisits,
         count(DISTINCT VesselId) AS TotalVessels,
         CAST(sum(DurationHours) AS DECIMAL(18,2)) AS TotalTradeHours,
         {half_up_mean('DurationHours')} AS AvgPortEfficiency
  FROM event_fact
  WHERE EventType = 'port_visit' AND PortCountry IS NOT NULL AND DurationHours > 0
    AND StartTime BETWEEN {PERIOD_START} AND {AS_OF}
  GROUP BY PortCountry)
SELECT *, row_number() OVER (ORDER BY TotalTradeHours DESC, Country) AS TradeVolumeRank,
       {AS_OF} AS ProcessingDate
FROM c"""

REGIONAL_TRADE_SQL = f"""
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH)) AS as_of),
snap AS (
  SELECT r.as_of, e.PortCountry AS Country, CAST(sum(e.DurationHours) AS DECIMAL(18,2)) AS hours,
         {half_up_mean('e.DurationHours')} AS eff
  FROM event_fact e JOIN runs r
    ON {utc('e.StartTime')} BETWEEN r.as_of - INTERVAL 30 DAY AND r.as_of
  WHERE e.EventType = 'port_visit' AND e.PortCountry IS NOT NULL AND e.DurationHours > 0
  GROUP BY r.as_of, e.PortCountry)
SELECT Country, count(*) AS TotalPorts, CAST(sum(hours) AS DECIMAL(18,2)) AS RegionTradeVolume,
       {half_up_mean('eff')} AS RegionEfficiency
FROM snap GROUP BY Country"""

PORT_ANALYSIS_BACKFILL_SQL = f"""
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-10-31', INTERVAL 1 DAY)) AS as_of)
SELECT timezone('UTC', r.as_of) AS ProcessingDate, e.PortId, max(e.PortName) AS PortName,
       max(e.PortCountry) AS PortCountry, count(*) AS PortVisitCount,
       {half_up_mean('e.DurationHours')} AS AvgStayHours,
       CAST(sum(e.DurationHours) AS DECIMAL(18,2)) AS TotalTradeHours,
       count(DISTINCT e.VesselId) AS PortVessels,
       timezone('UTC', r.as_of - INTERVAL 30 DAY) AS AnalysisPeriodStart,
       timezone('UTC', r.as_of) AS AnalysisPeriodEnd
FROM event_fact e JOIN runs r ON {utc('e.StartTime')} BETWEEN r.as_of - INTERVAL 30 DAY AND r.as_of
WHERE e.EventType = 'port_visit' AND e.PortId IS NOT NULL AND e.DurationHours > 0
GROUP BY r.as_of, e.PortId"""

TOP_INVESTMENTS_SQL = f"""
WITH i AS ({INVESTMENT_INSIGHTS_SQL}),
p AS ({PORT_VISIT_ANALYSIS_SQL}),
h AS (SELECT i.PortId, i.PortName, i.PortCountry, p.TotalTradeHours, i.InvestmentPriority, i.OverallScore,
             i.ExpectedROI
      FROM i JOIN p ON i.PortId = p.PortId WHERE i.InvestmentPriority = 'HIGH')
SELECT CAST(row_number() OVER (ORDER BY OverallScore DESC, PortId) AS INTEGER) AS rank_no, *
FROM h ORDER BY OverallScore DESC, PortId LIMIT 10"""

PRIORITY_CHANGES_SQL = f"""
WITH cur AS ({INVESTMENT_INSIGHTS_SQL}),
prev AS ({_insights(PREVIOUS_AS_OF, PREVIOUS_PERIOD_START)}),
j AS (SELECT cur.PortId, cur.PortName, prev.InvestmentPriority AS previous_priority,
             cur.InvestmentPriority AS current_priority, prev.OverallScore AS previous_score,
             cur.OverallScore AS current_score
      FROM cur LEFT JOIN prev ON cur.PortId = prev.PortId)
SELECT *, CASE
    WHEN current_priority = 'HIGH' AND (previous_priority IS NULL OR previous_priority <> 'HIGH') THEN 'NEW_HIGH'
    WHEN previous_priority IS NULL THEN 'NEW'
    WHEN (CASE current_priority WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END)
       > (CASE previous_priority WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END) THEN 'UP'
    ELSE 'DOWN' END AS change
FROM j WHERE previous_priority IS NULL OR previous_priority <> current_priority"""

PORT_INVESTMENT_MAP_SQL = f"""
WITH i AS ({INVESTMENT_INSIGHTS_SQL}),
pos AS (
  SELECT PortId, PortLatitude, PortLongitude,
         row_number() OVER (PARTITION BY PortId ORDER BY StartTime DESC, EventId DESC) AS rn
  FROM event_fact
  WHERE PortId IS NOT NULL AND PortLatitude IS NOT NULL AND PortLongitude IS NOT NULL
    AND StartTime <= {AS_OF})
SELECT i.PortId, i.PortName, i.PortCountry, pos.PortLatitude AS latitude, pos.PortLongitude AS longitude,
       i.InvestmentPriority, i.OverallScore, i.ExpectedROI
FROM i LEFT JOIN pos ON i.PortId = pos.PortId AND pos.rn = 1"""

TOP_VESSELS_SQL = f"""
WITH v AS ({VESSEL_ACTIVITY_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY TotalPortVisits DESC, VesselId) AS INTEGER) AS rank_no,
       VesselId, VesselName, VesselFlag, TotalPortVisits, UniquePortsVisited, MostFrequentPort
FROM v ORDER BY TotalPortVisits DESC, VesselId LIMIT 20"""

DATA_OVERVIEW_SQL = """
SELECT count(*) AS TotalEvents, count(DISTINCT VesselId) AS UniqueVessels, count(DISTINCT PortId) AS UniquePorts,
       min(StartTime) AS EarliestEventTime, max(StartTime) AS LatestEventTime
FROM event_fact"""

PORT_VISIT_STATS_SQL = f"""
SELECT PortName, PortId, count(*) AS VisitCount, count(DISTINCT VesselId) AS UniqueVessels,
       {exact_mean_double('DurationHours')} AS AvgDurationHours
FROM event_fact GROUP BY PortName, PortId
ORDER BY VisitCount DESC, PortId NULLS LAST, PortName NULLS LAST"""

VESSEL_STATS_SQL = """
SELECT VesselId, count(*) AS PortVisits, count(DISTINCT PortId) AS UniquePortsVisited,
       CAST(sum(DurationHours) AS DECIMAL(38,2)) AS TotalDurationHours
FROM event_fact GROUP BY VesselId ORDER BY PortVisits DESC, VesselId"""

DAILY_TREND_SQL = f"""
SELECT CAST({utc('StartTime')} AS DATE) AS EventDate, count(*) AS DailyEvents,
       count(DISTINCT VesselId) AS DailyActiveVessels, count(DISTINCT PortId) AS DailyActivePorts
FROM event_fact GROUP BY 1 ORDER BY 1 DESC"""

PORT_DURATION_STATS_SQL = f"""
SELECT PortName, {exact_mean_double('DurationHours')} AS AvgDuration, min(DurationHours) AS MinDuration,
       max(DurationHours) AS MaxDuration, stddev_samp(CAST(DurationHours AS DOUBLE)) AS DurationStdDev
FROM event_fact WHERE DurationHours IS NOT NULL GROUP BY PortName
ORDER BY AvgDuration DESC, PortName NULLS LAST"""

VESSEL_FREQUENCY_BANDS_SQL = """
WITH v AS (SELECT VesselId, count(*) AS n FROM event_fact GROUP BY VesselId)
SELECT CASE WHEN n = 1 THEN 'Single Visit' WHEN n <= 5 THEN 'Low Frequency (2-5 visits)'
            WHEN n <= 20 THEN 'Medium Frequency (6-20 visits)' ELSE 'High Frequency (20+ visits)' END
         AS FrequencyCategory,
       count(*) AS VesselCount
FROM v GROUP BY 1 ORDER BY VesselCount DESC, FrequencyCategory"""

_EVENT_MEASURES = f"""count(*) AS TotalEvents, count(*) AS PortVisits, count(*) AS VesselVisits,
       {exact_mean_double('DurationHours')} AS AvgDuration,
       count(DISTINCT VesselId) + max(CASE WHEN VesselId IS NULL THEN 1 ELSE 0 END) AS UniqueVessels,
       count(DISTINCT PortId) + max(CASE WHEN PortId IS NULL THEN 1 ELSE 0 END) AS UniquePorts"""

EVENT_KPIS_SQL = f"""
SELECT EventType, CAST(date_trunc('month', {utc('StartTime')}) AS DATE) AS month, {_EVENT_MEASURES}
FROM event_fact GROUP BY 1, 2"""

SLICED_EVENT_KPIS_SQL = f"""
SELECT PortCountry, {_EVENT_MEASURES}
FROM event_fact
WHERE CAST({utc('StartTime')} AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
  AND EventType = 'port_visit'
GROUP BY PortCountry"""


def _busiest(where: str) -> str:
    return f"""
WITH n AS (SELECT PortName, count(*) AS VisitCount, count(DISTINCT VesselId) AS UniqueVessels
           FROM event_fact {where} GROUP BY PortName)
SELECT CAST(row_number() OVER (ORDER BY VisitCount DESC, PortName NULLS LAST) AS INTEGER) AS rank_no, *
FROM n ORDER BY VisitCount DESC, PortName NULLS LAST LIMIT 10"""


TOP_PORTS_RECENT_SQL = _busiest(f"WHERE StartTime >= {tstz('2024-10-24 00:00:00')}")
TOP_PORTS_SQL = _busiest("")

DATE_DIMENSION_SQL = f"""
WITH b AS (SELECT min(CAST({utc('StartTime')} AS DATE)) AS lo, max(CAST({utc('StartTime')} AS DATE)) AS hi
           FROM event_fact),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
             AS Date FROM b WHERE lo IS NOT NULL)
SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
       CAST(day(Date) AS INTEGER) AS Day, CAST(dayofweek(Date) + 1 AS INTEGER) AS Weekday
FROM d"""

STAY_HISTOGRAM_SQL = """
SELECT CAST(floor(DurationHours / 6) * 6 AS DECIMAL(18,2)) AS bucket_start, count(*) AS visits
FROM event_fact WHERE EventType = 'port_visit' AND DurationHours IS NOT NULL AND DurationHours >= 0
GROUP BY 1"""

ACTIVITY_HEATMAP_SQL = """
SELECT CAST(floor(PortLatitude) AS INTEGER) AS lat_cell, CAST(floor(PortLongitude) AS INTEGER) AS lon_cell,
       count(*) AS visits, count(DISTINCT VesselId) AS vessels
FROM event_fact WHERE EventType = 'port_visit' AND PortLatitude IS NOT NULL AND PortLongitude IS NOT NULL
GROUP BY 1, 2"""

DATA_FRESHNESS_SQL = f"""
SELECT max(StartTime) AS newest_start, max(ProcessingDate) AS newest_load,
       (epoch_us({tstz('2024-11-01 00:00:00')}) - epoch_us(max(StartTime))) / 3600000000.0 AS start_age_hours,
       (epoch_us({tstz('2024-11-01 00:00:00')}) - epoch_us(max(ProcessingDate))) / 3600000000.0 AS load_age_hours
FROM event_fact"""

_VALID_VISITS = """
  EventType = 'port_visit' AND PortId IS NOT NULL AND PortName IS NOT NULL AND VesselId IS NOT NULL
  AND StartTime IS NOT NULL AND DurationHours > 0 AND DurationHours <= 8760"""

COUNTRY_VISIT_STATS_SQL = f"""
SELECT PortCountry AS port_country, count(*) AS total_visits, count(DISTINCT PortId) AS unique_ports,
       count(DISTINCT VesselId) AS unique_vessels, {exact_mean_double('DurationHours')} AS avg_duration_hours,
       CAST(sum(DurationHours) AS DOUBLE) AS total_duration_hours
FROM event_fact WHERE {_VALID_VISITS} GROUP BY PortCountry"""

PORT_SUMMARY_STATS_SQL = f"""
SELECT PortId AS port_id, PortName AS port_name, PortCountry AS port_country,
       CAST(PortLatitude AS DOUBLE) AS port_latitude, CAST(PortLongitude AS DOUBLE) AS port_longitude,
       count(*) AS visit_count, count(DISTINCT VesselId) AS unique_vessels,
       {exact_mean_double('DurationHours')} AS avg_stay_hours, CAST(sum(DurationHours) AS DOUBLE) AS total_trade_hours,
       min(StartTime) AS first_visit, max(StartTime) AS last_visit, {AS_OF} AS processing_date
FROM event_fact WHERE {_VALID_VISITS} GROUP BY 1, 2, 3, 4, 5"""

VESSEL_TRAJECTORY_SQL = """
SELECT VesselId, CAST(row_number() OVER (PARTITION BY VesselId ORDER BY StartTime, EventId) AS INTEGER) AS seq,
       EventId, PortId, PortName, StartTime, EndTime, PortLatitude AS latitude, PortLongitude AS longitude
FROM event_fact WHERE EventType = 'port_visit' AND PortId IS NOT NULL"""

RECENT_EVENT_DETAIL_SQL = f"""
SELECT EventId, EventType, VesselId, PortId, PortName, StartTime, DurationHours,
       CAST({utc('StartTime')} AS DATE) AS EventDate, CAST(hour({utc('StartTime')}) AS INTEGER) AS EventHour,
       CAST(dayofweek({utc('StartTime')}) + 1 AS INTEGER) AS DayOfWeek
FROM event_fact WHERE StartTime >= {PERIOD_START}
ORDER BY StartTime DESC, EventId"""

PORT_VIEW_SQL = f"""
SELECT PortName, PortId, count(*) AS VisitCount, count(DISTINCT VesselId) AS UniqueVessels,
       {exact_mean_double('DurationHours')} AS AvgDuration, min(StartTime) AS FirstVisit, max(StartTime) AS LastVisit
FROM event_fact GROUP BY PortName, PortId"""

VESSEL_VIEW_SQL = """
SELECT VesselId, count(*) AS TotalVisits, count(DISTINCT PortId) AS PortsVisited,
       CAST(sum(DurationHours) AS DECIMAL(38,2)) AS TotalDuration, min(StartTime) AS FirstActivity,
       max(StartTime) AS LastActivity
FROM event_fact GROUP BY VesselId"""

DAILY_VIEW_SQL = f"""
SELECT CAST({utc('StartTime')} AS DATE) AS EventDate, count(*) AS DailyEvents, count(DISTINCT VesselId) AS DailyVessels,
       count(DISTINCT PortId) AS DailyPorts, {exact_mean_double('DurationHours')} AS AvgDuration
FROM event_fact GROUP BY 1 ORDER BY 1 DESC"""

EVENT_DASHBOARD_REFRESH_SQL = f"""
SELECT 'recent_event_detail' AS table_name, (SELECT count(*) FROM ({RECENT_EVENT_DETAIL_SQL})) AS row_count
UNION ALL SELECT 'port_view', (SELECT count(*) FROM ({PORT_VIEW_SQL}))
UNION ALL SELECT 'vessel_view', (SELECT count(*) FROM ({VESSEL_VIEW_SQL}))
UNION ALL SELECT 'daily_view', (SELECT count(*) FROM ({DAILY_VIEW_SQL}))"""

_STAYS = """
SELECT PortId, VesselId, EventId, epoch_us(StartTime) AS s, epoch_us(StartTime) + CAST(DurationHours * 100 AS BIGINT) * 36000000 AS e, StartTime
FROM event_fact
WHERE EventType = 'port_visit' AND PortId IS NOT NULL AND PortName IS NOT NULL AND DurationHours > 0 AND DurationHours <= 8760"""

# Occupancy changes only when a stay begins, or at midnight: the vessels there are counted at each such moment.
PORT_OCCUPANCY_SQL = f"""
WITH v AS ({_STAYS}),
d AS (SELECT PortId, VesselId, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
      FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM v)),
m AS (SELECT DISTINCT PortId, day, s AS t FROM d),
p AS (SELECT m.PortId, m.day, m.t, count(DISTINCT d.VesselId) AS n
      FROM m JOIN d ON m.PortId = d.PortId AND m.day = d.day AND d.s <= m.t AND m.t < d.e GROUP BY ALL),
u AS (SELECT PortId, day, VesselId, greatest(s, coalesce(max(e) OVER (PARTITION BY PortId, day, VesselId ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS s, e FROM d),
h AS (SELECT PortId, day, count(DISTINCT VesselId) AS vessels, sum(greatest(e - s, 0)) / 3600000000.0 AS hours FROM u GROUP BY ALL)
SELECT PortId, DATE '1970-01-01' + CAST(day AS INTEGER) AS port_day, max(n) AS peak_vessels, any_value(vessels) AS vessels,
       CAST(any_value(hours) AS DOUBLE) AS vessel_hours
FROM p JOIN h USING (PortId, day) GROUP BY PortId, day"""

CONFLICTING_VISITS_SQL = f"""
WITH v AS ({_STAYS})
SELECT a.VesselId, a.EventId AS first_event, b.EventId AS second_event, a.PortId AS first_port, b.PortId AS second_port,
       b.StartTime AS overlap_start, (least(a.e, b.e) - b.s) / 3600000000.0 AS overlap_hours
FROM v a JOIN v b ON a.VesselId = b.VesselId AND a.PortId <> b.PortId AND (a.s, a.EventId) < (b.s, b.EventId) AND b.s < a.e"""

VOYAGE_NETWORK_SQL = """
WITH c AS (SELECT *, epoch_us(StartTime) AS s FROM event_fact WHERE EventType = 'port_visit' AND PortId IS NOT NULL),
l AS (SELECT VesselId, PortId, StartTime, s, lag(PortId) OVER w AS port, lag(DurationHours) OVER w AS stay,
             lag(s) OVER w + CAST(lag(DurationHours) OVER w * 100 AS BIGINT) * 36000000 AS gone
      FROM c WINDOW w AS (PARTITION BY VesselId ORDER BY StartTime, EventId))
SELECT port AS from_port, PortId AS to_port, count(*) AS voyages, count(DISTINCT VesselId) AS vessels,
       min(StartTime) AS first_arrival, max(StartTime) AS last_arrival,
       avg((s - gone) / 3600000000.0) FILTER (WHERE stay > 0 AND gone <= s) AS mean_sailing_hours
FROM l WHERE port <> PortId GROUP BY ALL"""
