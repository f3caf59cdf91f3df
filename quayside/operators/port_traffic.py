"""Vessels in port over time: occupancy, visits that conflict, and voyages between ports.

A stay lasts from its start for its duration.  Stays are cut at UTC midnights, and calls are followed from
day to day by one row per vessel and day, so neither a busy port nor a busy vessel fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.sequencing import with_previous

HOUR = 3_600_000_000  # in microseconds
DAY = 24 * HOUR


def _start() -> Column:
    return F.unix_micros("StartTime")


def _end() -> Column:
    """End of a stay; durations have two places, so whole microseconds."""
    return _start() + (F.col("DurationHours") * F.lit(HOUR)).cast("long")


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(DAY)).cast("int")


def port_occupancy(valid: DataFrame) -> DataFrame:
    """Per port and UTC day: the most vessels there at one moment, distinct vessels, and their hours in port."""
    stays = valid.select("PortId", "VesselId", _start().alias("start"), _end().alias("end"))
    days = stays.withColumn("day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("end") - 1))))
    from_midnight = F.col("day").cast("long") * F.lit(DAY)
    parts = days.select(
        "PortId", "VesselId", "day", F.greatest("start", from_midnight).alias("start"), F.least("end", from_midnight + F.lit(DAY)).alias("end")
    )
    # A vessel's overlapping stays count once: each part begins where the earlier ones end.
    earlier = Window.partitionBy("PortId", "day", "VesselId").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = parts.withColumn("reached", F.max("end").over(earlier))
    fresh = reached.withColumn("start", F.greatest("start", "reached")).filter(F.col("end") > F.col("start"))
    arrival = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.col("reached").isNull().cast("int").alias("vessels"), (F.col("end") - F.col("start")).alias("time"))
    departure = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("vessels"), F.lit(0).cast("long").alias("time"))
    changes = fresh.select("PortId", "day", F.explode(F.array(arrival, departure)).alias("c")).groupBy("PortId", "day", "c.at").agg(
        F.sum("c.change").alias("change"), F.sum("c.vessels").alias("vessels"), F.sum("c.time").alias("time")
    )
    present = F.sum("change").over(Window.partitionBy("PortId", "day").orderBy("at"))
    return changes.withColumn("present", present).groupBy("PortId", F.date_from_unix_date("day").alias("port_day")).agg(
        F.max("present").alias("peak_vessels"), F.sum("vessels").alias("vessels"), (F.sum("time") / F.lit(HOUR)).alias("vessel_hours")
    )


def conflicting_visits(valid: DataFrame) -> DataFrame:
    """Pairs of visits that put one vessel in two ports at once.

    The later visit of a pair starts during the earlier one: it is looked for on the day of its start
    among all visits that touch this day, so each pair is found once.
    """
    visits = valid.select("VesselId", "EventId", "PortId", "StartTime", _start().alias("start"), _end().alias("end"))
    first = visits.drop("StartTime").withColumn("day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("end") - 1)))).alias("a")
    second = visits.withColumn("day", _day(F.col("start"))).alias("b")
    in_order = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.EventId") < F.col("b.EventId")))
    same = (F.col("a.VesselId") == F.col("b.VesselId")) & (F.col("a.day") == F.col("b.day"))
    pairs = first.join(second, same & in_order & (F.col("b.start") < F.col("a.end")) & (F.col("a.PortId") != F.col("b.PortId")))
    return pairs.select(
        "a.VesselId",
        F.col("a.EventId").alias("first_event"),
        F.col("b.EventId").alias("second_event"),
        F.col("a.PortId").alias("first_port"),
        F.col("b.PortId").alias("second_port"),
        F.col("b.StartTime").alias("overlap_start"),
        ((F.least("a.end", "b.end") - F.col("b.start")) / F.lit(HOUR)).alias("overlap_hours"),
    )


def voyage_network(calls: DataFrame) -> DataFrame:
    """Voyages between each ordered pair of ports: consecutive calls of a vessel at different ports."""
    order = [F.col("StartTime"), F.col("EventId")]
    linked = with_previous(calls, "VesselId", order, F.to_date("StartTime"), ["PortId", "StartTime", "DurationHours"])
    left = F.unix_micros("previous.StartTime") + (F.col("previous.DurationHours") * F.lit(HOUR)).cast("long")
    at_sea = F.when((F.col("previous.DurationHours") > 0) & (left <= _start()), (_start() - left) / F.lit(HOUR))
    voyages = linked.filter(F.col("previous.PortId") != F.col("PortId"))
    return voyages.groupBy(F.col("previous.PortId").alias("from_port"), F.col("PortId").alias("to_port")).agg(
        F.count(F.lit(1)).alias("voyages"),
        F.count_distinct("VesselId").alias("vessels"),
        F.min("StartTime").alias("first_arrival"),
        F.max("StartTime").alias("last_arrival"),
        F.avg(at_sea).alias("mean_sailing_hours"),
    )
