"""Daily port activity kept current from the event deliveries, corrections included.

State is the latest delivery of every event (all types, so an event that stops
being a port visit drops out), stored partitioned by the month of its start.
For each micro-batch of landed pages:

1. each event's latest delivery in the batch is compared with its stored
   delivery, found by reading only the key and month columns; it wins when its
   (landing time, page, position) is greater;
2. the day rows that each page changes, as they are after that page, are
   saved for the batch; pages that wait together are one batch, and one pass
   over their events gives the rows of all pages;
3. the months holding a winner's old or new row are rewritten in the state;
4. the days of the saved rows are recomputed from the state, and only the months of those
   days are rewritten in the day table; the saved rows are also appended
   to an updates log for downstream consumers.

A batch that stopped between these steps is replayed after a restart.  Its
deliveries may no longer win, but the days saved before the state changed are
recomputed, so the day table ends as after an uninterrupted run.  The updates
log can then hold the same day rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import events as ev
from quayside.session import shared_dir
from quayside.sources.monthly import MONTH, MonthlyTable
from quayside.sources.warehouse import Warehouse
from quayside.streaming.sources import delivered_pages

STATE = T.StructType(
    [
        T.StructField("EventId", T.StringType()),
        T.StructField("EventType", T.StringType()),
        T.StructField("PortId", T.StringType()),
        T.StructField("VesselId", T.StringType()),
        T.StructField("StartTime", T.TimestampType()),
        T.StructField("DurationHours", T.DecimalType(18, 2)),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

DAYS = T.StructType(
    [
        T.StructField("PortId", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("visits", T.LongType()),
        T.StructField("vessels", T.LongType()),
        T.StructField("hours", T.DecimalType(28, 2)),
    ]
)

PAGE = ["delivered_at", "file_name"]
STAMP = [*PAGE, "position"]
UPDATES = T.StructType([*DAYS.fields, *(STATE[c] for c in PAGE)])


def _visits(rows: DataFrame) -> DataFrame:
    visits = rows.filter((F.col("EventType") == "port_visit") & F.col("PortId").isNotNull())
    return visits.withColumn("visit_date", F.to_date("StartTime"))


def _moves(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """What each page adds to days (``n`` = 1) and takes from them (-1).

    ``newer`` has the deliveries that came after the ``stored`` rows of their events.
    """
    last = F.max_by(F.struct(*STATE.fieldNames()), "position").alias("row")
    versions = newer.groupBy("EventId", *PAGE).agg(last).select("row.*").withColumn("added", F.struct(*PAGE))
    first = stored.select(*STATE.fieldNames(), F.lit(None).cast(versions.schema["added"].dataType).alias("added"))
    removed = F.lead(F.struct(*PAGE)).over(Window.partitionBy("EventId").orderBy(*STAMP))
    moves = F.array(F.struct(F.col("added").alias("page"), F.lit(1).alias("n")), F.struct(F.col("removed").alias("page"), F.lit(-1).alias("n")))
    return (
        _visits(first.unionByName(versions).withColumn("removed", removed))
        .select("PortId", "visit_date", "VesselId", "DurationHours", F.inline(moves))
        .filter(F.col("page").isNotNull())
    )


def page_updates(state: DataFrame, moves: DataFrame) -> DataFrame:
    """The day rows that each page changes, as they are after it; a day left without visits has 0.

    ``state`` has the events before the first page.
    """
    day, hours = ["PortId", "visit_date"], F.col("DurationHours")
    before = _visits(state).join(moves.select(day).distinct(), day, "left_semi").select(
        *day, "VesselId", "DurationHours", F.lit(None).cast(moves.schema["page"].dataType).alias("page"), F.lit(1).alias("n")
    )
    by_vessel = before.unionByName(moves).groupBy(*day, "VesselId", "page").agg(
        F.sum("n").alias("visits"), F.sum(F.col("n") * hours).alias("hours"), F.sum(F.when(hours.isNotNull(), F.col("n"))).alias("timed")
    )
    seen = F.sum("visits").over(Window.partitionBy(*day, "VesselId").orderBy("page"))
    came = (seen > 0).cast("int") - (seen - F.col("visits") > 0).cast("int")
    sums = by_vessel.withColumn("vessels", came).groupBy(*day, "page").agg(*(F.sum(c).alias(c) for c in ("visits", "vessels", "hours", "timed")))
    total = {c: F.sum(c).over(Window.partitionBy(*day).orderBy("page")) for c in ("visits", "vessels", "hours", "timed")}
    rows = sums.select(*day, *(total[c].alias(c) for c in ("visits", "vessels")), F.when(total["timed"] > 0, total["hours"]).alias("hours"), "page")
    return rows.filter(F.col("page").isNotNull()).select("*", "page.*").select(*(F.col(f.name).cast(f.dataType) for f in UPDATES))


def day_rows(state: DataFrame) -> DataFrame:
    return _visits(state).groupBy("PortId", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("VesselId").alias("vessels"),
        F.sum("DurationHours").cast(T.DecimalType(28, 2)).alias("hours"),
    )


class PortActivity:
    """Maintains the event state and the (port, day) table in a warehouse."""

    def __init__(self, store: Warehouse, prefix: str = "port_activity"):
        spark = store.spark
        self.store = store
        self.state = MonthlyTable(spark, store.path(f"{prefix}/events"), STATE, "StartTime")
        self.days_table = MonthlyTable(spark, store.path(f"{prefix}/days"), DAYS, "visit_date")
        self.updates_path = store.path(f"{prefix}/updates")
        self.touched_path = store.path(f"{prefix}/touched")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        shared_dir(batch.sparkSession)  # checkpoints below need a reliable folder
        normalized = ev.normalize_feed(batch).filter(ev.passes_row_checks())
        incoming = normalized.select(*STATE.fieldNames()).checkpoint(eager=True)
        keys = incoming.select("EventId").distinct()
        located = [r[0] for r in self.state.locate(keys, "EventId").select(MONTH).distinct().collect()]
        stored = self.state.read_months(located).join(keys, "EventId", "left_semi")
        old = stored.select("EventId", F.struct(*STAMP).alias("old_stamp"))
        wins = F.col("old_stamp").isNull() | (F.struct(*STAMP) > F.col("old_stamp"))
        newer = incoming.join(old, "EventId", "left").filter(wins).drop("old_stamp").checkpoint(eager=True)
        saved = f"{self.touched_path}/batch={batch_id}"
        if not newer.isEmpty():
            replaced = stored.join(newer, "EventId", "left_semi")
            changed = ev.latest_delivery(newer).checkpoint(eager=True)
            moves = _moves(replaced, newer).checkpoint(eager=True)
            before = self.state.read_months(self._months(moves, "visit_date"))
            page_updates(before, moves).write.mode("append").parquet(saved)

            months = self._months(replaced.unionByName(changed), "StartTime")
            untouched = self.state.read_months(months).join(changed.select("EventId"), "EventId", "left_anti")
            self.state.replace_months(untouched.unionByName(changed), months)
        elif not self.store.exists(saved):
            return

        updates = batch.sparkSession.read.schema(UPDATES).parquet(saved).distinct()
        touched = updates.select("PortId", "visit_date").distinct()
        day_months = self._months(touched, "visit_date")
        refreshed = day_rows(_touched_state(self.state.read_months(day_months), touched))
        kept = self.days_table.read_months(day_months).join(touched, ["PortId", "visit_date"], "left_anti")
        self.days_table.replace_months(kept.unionByName(refreshed), day_months)
        updates.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.updates_path)

    def _months(self, rows: DataFrame, column: str) -> list[str]:
        return sorted(r[0] for r in rows.select(self.state.month_of(F.col(column))).distinct().collect())

    def days(self) -> DataFrame:
        return self.days_table.read().drop(MONTH)


def _touched_state(state: DataFrame, touched: DataFrame) -> DataFrame:
    keyed = state.withColumn("visit_date", F.to_date("StartTime"))
    return keyed.join(touched, ["PortId", "visit_date"], "left_semi").drop("visit_date")


def maintain_port_activity(
    spark: SparkSession,
    raw_dir: str,
    activity: PortActivity,
    checkpoint_dir: str,
    pages_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        delivered_pages(spark, raw_dir, pages_per_batch)
        .writeStream.foreachBatch(activity.merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
