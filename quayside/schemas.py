"""Declared schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(18, 2)
MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(18, 6)
SCORE = T.DecimalType(5, 2)
SUM = T.DecimalType(28, 2)

VESSEL = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ssvid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("vessel_class", T.StringType()),
    ]
)

PORT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# One element of the delivered `events` array.
RAW_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("vessel", VESSEL),
        T.StructField("port", PORT),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("duration_hours", T.DoubleType()),
    ]
)

# A delivered page: {"events": [...]}.
RAW_DOCUMENT = T.StructType([T.StructField("events", T.ArrayType(RAW_EVENT))])

# Flattened deliveries with their landing metadata.
EVENT_FEED = T.StructType(
    RAW_EVENT.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

EVENT_FACT = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("EventId", T.StringType()),
        T.StructField("EventType", T.StringType()),
        T.StructField("VesselId", T.StringType()),
        T.StructField("VesselName", T.StringType()),
        T.StructField("VesselFlag", T.StringType()),
        T.StructField("VesselClass", T.StringType()),
        T.StructField("PortId", T.StringType()),
        T.StructField("PortName", T.StringType()),
        T.StructField("PortCountry", T.StringType()),
        T.StructField("PortLatitude", COORD),
        T.StructField("PortLongitude", COORD),
        T.StructField("StartTime", T.TimestampType()),
        T.StructField("EndTime", T.TimestampType()),
        T.StructField("DurationHours", HOURS),
        T.StructField("ProcessingDate", T.TimestampType()),
        T.StructField("CreatedDate", T.TimestampType()),
    ]
)

# The 14 event columns a delivery supplies (everything but Id and the audit dates).
EVENT_COLUMNS = [f.name for f in EVENT_FACT.fields if f.name not in ("Id", "ProcessingDate", "CreatedDate")]
FACT_COLUMNS = [f.name for f in EVENT_FACT.fields]

# Maximum lengths of the string columns of the event fact (database column widths).
EVENT_LENGTH_LIMITS = {
    "EventId": 100,
    "EventType": 50,
    "VesselId": 100,
    "VesselName": 200,
    "VesselFlag": 10,
    "VesselClass": 100,
    "PortId": 100,
    "PortName": 200,
    "PortCountry": 100,
}
EVENT_REQUIRED = ["EventId", "EventType", "VesselId", "StartTime"]

EXPORT_MEASURES = [
    "Current_Week_Volume",
    "Current_Week_Price",
    "Previous_Year_Volume",
    "Previous_Year_Price",
    "YTD_Current_Volume",
    "YTD_Current_Price",
    "YTD_Previous_Volume",
    "YTD_Previous_Price",
]

EXPORT_FACT = T.StructType(
    [
        T.StructField("Source_Path", T.StringType()),
        T.StructField("Source_Row", T.IntegerType()),
        T.StructField("Week", T.IntegerType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Market", T.StringType()),
    ]
    + [T.StructField(m, MONEY) for m in EXPORT_MEASURES]
    + [
        T.StructField("Volume_Growth_Percent", MONEY),
        T.StructField("Price_Change_Percent", MONEY),
        T.StructField("Processing_Date", T.TimestampType()),
    ]
)
EXPORT_BUSINESS_COLUMNS = [f.name for f in EXPORT_FACT.fields if f.name not in ("Source_Path", "Source_Row")]

SHEET_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PIPELINE_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("time_generated", T.TimestampType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("records_processed", T.LongType()),
    ]
)

QUALITY_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("quality_score", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
