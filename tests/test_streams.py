"""Log streams: alerts delivered once across files and restarts; hourly counts include late rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quayside.operators import monitoring as mon
from quayside.schemas import EVENT_FEED, PIPELINE_RUNS, QUALITY_LOG
from quayside.sources.warehouse import Warehouse
from quayside.streaming import log_streams
from quayside.streaming.port_activity import PortActivity


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, oldest first, each a separate arrival."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        src = f"{folder}/_tmp{i}"
        name = next(n for n in os.listdir(src) if n.endswith(".parquet"))
        os.rename(os.path.join(src, name), os.path.join(folder, f"runs-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"runs-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_run_alerts_are_delivered_once(spark, data_dir, tmp_path):
    runs = spark.read.schema(PIPELINE_RUNS).parquet(f"{data_dir}/odd/pipeline_runs.parquet")
    landing = tmp_path / "runs"
    landing.mkdir()
    day = F.dayofmonth("time_generated")
    # Two arrivals split by day, then the whole log again (every record logged twice, late).
    _land(runs, str(landing), [day <= 15, day > 15, F.lit(True)])
    store = Warehouse(spark, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "cp")
    query = log_streams.stream_run_alerts(spark, str(landing), store, "alerts", "ExportStatsDaily", checkpoint,
                                          files_per_batch=1)
    query.awaitTermination()
    # A restart with nothing new delivers nothing more.
    log_streams.stream_run_alerts(spark, str(landing), store, "alerts", "ExportStatsDaily", checkpoint,
                                  files_per_batch=1).awaitTermination()
    got = spark.read.parquet(store.path("alerts"))
    expected = mon.run_alerts(runs, "ExportStatsDaily")
    assert got.count() == got.select("alert", "run_id").distinct().count()
    assert sorted(got.select("alert", "run_id").collect()) == sorted(expected.select("alert", "run_id").collect())


def test_quality_counts_include_late_rows(spark, data_dir, tmp_path):
    logs = spark.read.schema(QUALITY_LOG).parquet(f"{data_dir}/odd/quality_log.parquet")
    landing = tmp_path / "logs"
    landing.mkdir()
    _land(logs, str(landing), [F.col("log_id") % 2 == 0, F.col("log_id") % 2 == 1])
    store = Warehouse(spark, str(tmp_path / "wh"))
    log_streams.stream_quality_counts(spark, str(landing), store, "counts", str(tmp_path / "cp"),
                                      files_per_batch=1).awaitTermination()
    def rounded(df):
        return df.select("source_system", "hour_start", "records", F.round("avg_score", 9).alias("avg_score"))

    got = rounded(spark.read.parquet(store.path("counts")))
    expected = rounded(log_streams.quality_counts_by_hour(logs))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_pages_in_one_batch_each_publish_their_day_rows(spark, tmp_path):
    # Made-up deliveries: later pages correct port, day, vessel, type and duration of earlier events.
    def event(name, page, position, port="p1", vessel="v1", day=1, hours=2.0, kind="port_visit"):
        return {
            "event_id": name, "event_type": kind, "vessel": {"id": vessel}, "port": {"id": port}, "start": f"2024-01-{day:02d}T05:00:00Z",
            "duration_hours": hours, "file_name": f"page{page}", "position": position, "delivered_at": dt.datetime(2024, 2, page, 6),
        }

    pages = [
        [event("a", 1, 0), event("b", 1, 1), event("c", 1, 2, vessel="v2", hours=None), event("a", 1, 3, hours=3.0)],
        [event("a", 2, 0, day=2), event("d", 2, 1, port="p2")],
        [event("a", 3, 0, day=3), event("b", 3, 1, kind="fishing"), event("e", 3, 2, port="p2", vessel="v3", hours=1.5)],
        [event("a", 4, 0, vessel="v4"), event("d", 4, 1, port="p3", day=40 - 9)],
    ]
    feed = lambda rows: spark.createDataFrame([tuple(nested(r, EVENT_FEED)) for r in rows], EVENT_FEED)
    nested = lambda row, schema: [
        nested(row[f.name], f.dataType) if isinstance(row.get(f.name), dict) else row.get(f.name) for f in schema
    ]
    by_page = PortActivity(Warehouse(spark, str(tmp_path / "by_page")))
    at_once = PortActivity(Warehouse(spark, str(tmp_path / "at_once")))
    after = []
    for number, page in enumerate(pages):
        by_page.merge_batch(feed(page), number)
        after.append({(r.PortId, r.visit_date): (r.visits, r.vessels, r.hours) for r in by_page.days().collect()})
    at_once.merge_batch(feed(pages[0]), 0)
    at_once.merge_batch(feed([row for page in pages[1:] for row in page]), 1)
    assert sorted(map(str, at_once.days().collect())) == sorted(map(str, by_page.days().collect()))

    for activity in (by_page, at_once):
        published = sorted(spark.read.parquet(activity.updates_path).collect(), key=lambda r: r.delivered_at)
        known = {}
        for page, expected in enumerate(after, 1):
            known |= {(r.PortId, r.visit_date): (r.visits, r.vessels, r.hours) for r in published if r.file_name == f"page{page}"}
            assert {day: row for day, row in known.items() if row[0]} == expected
