"""Default run parameters of the scheduled jobs.

The event fact is complete up to the end of October 2024, so the port, vessel
and country reports run as of 2024-10-31 00:00 UTC over the 30 days before.
Deliveries after that (November and December 2024) are loaded by the daily
event run of 2025-01-01, which is also the run date of the export run.
"""

REPORT_AS_OF = "2024-10-31T00:00:00Z"
PREVIOUS_REPORT_AS_OF = "2024-09-30T00:00:00Z"
FRESHNESS_AS_OF = "2024-11-01T00:00:00Z"
LOAD_AS_OF = "2025-01-01T00:00:00Z"
MONITOR_AS_OF = "2024-06-30T00:00:00Z"
PERIOD_DAYS = 30
RECENT_DAYS = 7

# Events requested from the events service, and its page size.
FETCH_FIRST_DAY = "2024-10-01"
FETCH_END_DAY = "2025-01-01"
FETCH_PAGE = 1_000

# Pipeline whose failures and durations are monitored.
EXPORT_PIPELINE = "ExportStatsDaily"
# Source system whose quality scores are counted.
QUALITY_SOURCE = "export-sheets"

# Regional trade: monthly country snapshots from 2023-02-01 to 2024-11-01.
REGIONAL_FIRST_MONTH = "2023-02-01"
REGIONAL_LAST_MONTH = "2024-11-01"
# Port analysis backfill: every day of October 2024.
BACKFILL_FIRST_DAY = "2024-10-01"
BACKFILL_LAST_DAY = "2024-10-31"

# First day of the port activity forecast.
FORECAST_AS_OF = "2024-09-01"

# Dashboard slicers of the event and export pages.
EVENT_SLICE = {"date_from": "2024-06-01", "date_to": "2024-08-31", "event_types": ["port_visit"]}
EXPORT_SLICE = {
    "weeks": (10, 20),
    "categories": ["laks_og_orret", "sild_og_makrell"],
    "volume": (10, 1000),
    "price": (20, 200),
}
# Market share page: first half year, markets starting with A to M.
SHARE_WEEKS = (1, 26)
SHARE_MARKET_FIRST_LETTERS = ("A", "M")
