"""Event load jobs over the deliveries (``event_feed``) and the fact (``event_fact``) of a folder.

* ``event_batch_load``: the full daily run (check, quarantine, upsert, snapshots, report);
* ``event_batch_load_lite``: insert-only run with seven mapped columns;
* ``event_direct_append``: raw rows appended to a seven-column table;
* ``event_upsert``: merge of the newest day's delivery;
* profiles, checks and file-level helpers used by these runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import events as ev
from quayside.operators import port_analysis, quality, reports, scoring
from quayside.plans import defaults as D
from quayside.functions.columns import as_of_literal, in_period, parse_as_of
from quayside.plans.concurrent import run_together
from quayside.schemas import EVENT_FACT, EVENT_FEED, FACT_COLUMNS
from quayside.session import use_utc, warehouse_dir
from quayside.sources import delimited, raw_json, rest, tables
from quayside.sources.monthly import MonthlyTable
from quayside.sources.warehouse import Warehouse
from quayside.streaming.event_ingest import merge_into_monthly_fact

REPORT_COLUMNS = [
    "event_id", "event_type", "vessel_id", "port_id", "port_name", "port_country", "port_latitude", "port_longitude",
    "start_time", "duration_hours",
]
SUMMARY_COLUMNS = [
    "EventType", "VesselId", "VesselName", "VesselFlag", "VesselClass", "PortId", "PortName", "PortCountry",
    "StartTime", "DurationHours",
]
LITE_COLUMNS = ["EventId", "EventType", "VesselId", "PortId", "PortName", "StartTime", "DurationHours"]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries, read with the declared nested schema."""
    use_utc(spark)
    return spark.read.schema(EVENT_FEED).parquet(f"{folder.rstrip('/')}/event_feed.parquet")


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_fact(spark, folder)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, warehouse_dir(spark))


# -- checks and profiles -----------------------------------------------------------------


def event_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows that break the fact's constraints, with their reasons."""
    return ev.constraint_check(ev.normalize_feed(_feed(spark, folder)))


def event_null_profile(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """NULL counts and shares of key fields for all events and for port visits."""
    return quality.null_profile(ev.processed_events(_feed(spark, folder), as_of))


def event_quality_counts(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Rows with a port, invalid durations and distinct events, vessels and ports."""
    return quality.quality_counts(ev.processed_events(_feed(spark, folder), as_of))


def processing_report(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """One-row report of the batch, also written as a flat delimited file."""
    report = quality.processing_report(ev.processed_events(_feed(spark, folder), as_of), as_of)
    delimited.write_single_csv(report, _warehouse(spark).path("reports/processing_report.csv"))
    return report


def latest_delivery_file(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently landed delivery file and its row count; fails when there is none."""
    per_file = _feed(spark, folder).groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("row_count")
    )
    newest = per_file.orderBy(F.col("delivered_at").desc(), F.col("file_name").desc()).limit(1)
    if newest.isEmpty():
        raise FileNotFoundError("no delivery file has landed")
    return newest


def processed_events_csv(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Processed events written as delimited text with a header, then read back by column name."""
    rows = ev.processed_events(_feed(spark, folder), as_of)
    target = _warehouse(spark).path("processed/processed_events.csv")
    delimited.write_delimited(rows, target)
    return delimited.read_delimited(spark, target, rows.schema)


def port_visit_dataset(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Valid port visits with date columns, written as delimited text with a header and read back."""
    visits = ev.with_visit_dates(ev.processed_events(_feed(spark, folder), as_of).filter(quality.is_valid_visit()))
    target = _warehouse(spark).path("processed/port_visits.csv")
    delimited.write_delimited(visits, target)
    return delimited.read_delimited(spark, target, visits.schema)


def load_reconciliation(spark: SparkSession, folder: str, fact: DataFrame | None = None) -> DataFrame:
    """Delivered events that the event fact (by default the folder's) lacks or holds with other values."""
    latest = ev.latest_delivery(checked_batch(_feed(spark, folder)))
    return ev.compare_with_fact(latest, _fact(spark, folder) if fact is None else fact)


def rest_event_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Port visits and fishing events of three months, in pages as the events service answers; from recorded deliveries."""
    return rest.recorded_events(_feed(spark, folder), ["port_visit", "fishing"], D.FETCH_FIRST_DAY, D.FETCH_END_DAY, D.FETCH_PAGE)


def rest_stats_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Daily port visits with confidence 3 and 4 over two years, from the newest recorded answer of the statistics service."""
    use_utc(spark)
    body = rest.stats_request(["port-visits-events:latest"], [3, 4], "2023-01-01", "2025-01-01")
    return rest.recorded_stats(tables.read_table(spark, folder, "stats_responses"), body)


def raw_json_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land one enveloped JSON document per landing second, then read the documents back."""
    raw_dir = _warehouse(spark).path(f"raw/fishing-events/{uuid.uuid4().hex}")
    raw_json.land_documents(_feed(spark, folder), raw_dir)
    return raw_json.read_documents(spark, raw_dir)


# -- loads --------------------------------------------------------------------------------


def checked_batch(feed: DataFrame, quarantine: Warehouse | None = None, as_of=None) -> DataFrame:
    """Normalized deliveries that pass the NULL and length checks; failures go to quarantine."""
    normalized = ev.normalize_feed(feed)
    if quarantine is not None:
        rejected = ev.with_row_reasons(normalized).filter(F.size("reasons") > 0)
        quarantine.replace_snapshot("quarantine/events", rejected, as_of)
    return normalized.filter(ev.passes_row_checks())


def event_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest delivery day into the fact by EventId, written as a new table version.

    An event delivered more than once that day enters with its latest delivery.
    """
    feed = _feed(spark, folder)
    last_day = feed.agg(F.date_format(F.max("delivered_at"), "yyyy-MM-dd")).first()[0]
    day = feed.filter(F.to_date("delivered_at") == F.lit(last_day).cast("date"))
    batch = ev.latest_delivery(checked_batch(day))
    newest = batch.agg(F.unix_micros(F.max("delivered_at"))).first()[0]
    as_of = dt.datetime.fromtimestamp(newest / 1_000_000, tz=dt.timezone.utc)
    merged = ev.upsert_events(_fact(spark, folder), batch.drop(*ev.DELIVERY_COLUMNS), as_of)
    return _warehouse(spark).commit_version("event_fact", merged, sort_by=["StartTime"]).select(*FACT_COLUMNS)


def _valid_visit_columns(processed: DataFrame) -> DataFrame:
    return processed.select(
        F.col("event_type").alias("EventType"),
        F.col("port_id").alias("PortId"),
        F.col("port_name").alias("PortName"),
        F.col("port_country").alias("PortCountry"),
        F.col("port_latitude").alias("PortLatitude"),
        F.col("port_longitude").alias("PortLongitude"),
        F.col("vessel_id").alias("VesselId"),
        F.col("start_time").alias("StartTime"),
        F.col("duration_hours").alias("DurationHours"),
    )


def event_batch_load(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """The full daily event run; returns the fact after the upsert.

    With ``spark.quayside.eventFact`` naming a month-partitioned fact table the
    batch is merged into it (seeded from the folder's event_fact when absent)
    and only touched months are rewritten; otherwise the folder's event_fact is
    the target and the merged fact is written as a new table version.
    """
    wh = _warehouse(spark)
    feed = _feed(spark, folder)
    # The reports share one pass over the deliveries; its rows are kept on disk, not in memory.
    processed = ev.processed_events(feed, as_of).select(*REPORT_COLUMNS).persist(StorageLevel.DISK_ONLY)
    normalized = ev.normalize_feed(feed)
    batch = ev.latest_delivery(normalized.filter(ev.passes_row_checks())).drop(*ev.DELIVERY_COLUMNS)
    batch = batch.checkpoint(eager=True)
    rejected = ev.with_row_reasons(normalized).filter(F.size("reasons") > 0)
    valid = reports.valid_port_visits(_valid_visit_columns(processed))

    def merge() -> DataFrame:
        # ``batch`` holds one row per EventId (a grouped latest-delivery selection).
        persistent = spark.conf.get("spark.quayside.eventFact", None)
        if persistent:
            table = MonthlyTable(spark, persistent, EVENT_FACT, "StartTime")
            if not table.exists():
                table.write_all(_fact(spark, folder))
            stamp = as_of_literal(as_of)
            merge_into_monthly_fact(table, batch.withColumn("_processed", stamp).withColumn("_created", stamp))
            return table.read().select(*FACT_COLUMNS)
        merged = ev.upsert_events(_fact(spark, folder), batch, as_of, check_keys=False)
        return wh.commit_version("event_fact", merged, sort_by=["StartTime"]).select(*FACT_COLUMNS)

    def batch_reports() -> None:
        # The first report fills the kept rows, so that the others do not parse the deliveries again.
        wh.replace_snapshot("reports/null_profile", quality.null_profile(processed), as_of)
        run_together(
            lambda: wh.replace_snapshot("reports/quality_counts", quality.quality_counts(processed), as_of),
            lambda: delimited.write_single_csv(
                reports.port_summary_stats(valid, as_of), wh.path("processed/port_summary.csv")
            ),
            lambda: delimited.write_single_csv(
                quality.processing_report(processed, as_of), wh.path("reports/processing_report.csv")
            ),
        )

    # The run's reports do not depend on the merge: submit them alongside it.
    try:
        *_, fact = run_together(batch_reports, lambda: wh.replace_snapshot("quarantine/events", rejected, as_of), merge)
    finally:
        processed.unpersist()

    # All summaries cover the same days: find their rows in the fact once.
    end = parse_as_of(as_of)
    recent = in_period(fact.select(*SUMMARY_COLUMNS), "StartTime", end - dt.timedelta(days=D.PERIOD_DAYS), end)
    recent = recent.checkpoint(eager=True)

    def ports_and_scores() -> None:
        analysis = port_analysis.port_visit_analysis(recent, as_of, D.PERIOD_DAYS)
        ports = wh.replace_snapshot("port_visit_analysis", analysis, as_of)
        wh.replace_snapshot("investment_insights", scoring.investment_insights(ports, as_of), as_of)

    run_together(
        ports_and_scores,
        lambda: wh.replace_snapshot(
            "vessel_activity_summary", port_analysis.vessel_activity_summary(recent, as_of, D.PERIOD_DAYS), as_of
        ),
        lambda: wh.replace_snapshot(
            "country_trade_summary", port_analysis.country_trade_summary(recent, as_of, D.PERIOD_DAYS), as_of
        ),
    )
    return fact


def event_batch_load_lite(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Insert-only run: new events with seven mapped columns, then the lite snapshots."""
    wh = _warehouse(spark)
    batch = ev.latest_delivery(checked_batch(_feed(spark, folder), wh, as_of), earliest=True)
    merged = ev.insert_new_events(_fact(spark, folder), batch, as_of, LITE_COLUMNS)
    fact = wh.commit_version("event_fact_lite", merged, sort_by=["StartTime"]).select(*FACT_COLUMNS)
    ports = wh.replace_snapshot("port_visit_analysis", port_analysis.port_visit_analysis(fact, as_of), as_of)
    wh.replace_snapshot("investment_insights_lite", scoring.investment_insights(ports, as_of, lite=True), as_of)
    return fact


def direct_append(rows: DataFrame, target: str) -> DataFrame:
    """Append rows to the seven-column table at ``target``, creating it on first use."""
    rows.write.mode("append").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def event_direct_append(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append every delivered row as seven nullable columns; reruns add duplicates.

    Without ``target`` the run lands in a new table of its own under the warehouse.
    """
    target = target or _warehouse(spark).path(f"direct_events/run-{uuid.uuid4().hex}")
    return direct_append(ev.direct_rows(_feed(spark, folder)), target)
