"""Approximate aggregates for fast dashboards over the whole event history.

Both use mergeable sketches that Spark combines partially on the map side, so
a hub port's rows never meet in one task:

* distinct vessels: an HLL sketch (Apache DataSketches via ``hll_sketch_agg``);
  small counts stay in the sketch's exact list mode, larger ones have about 1%
  relative error at ``lg_k = 14``.  Sketches can also be stored and unioned to
  roll days up to months;
* stay quantiles: ``percentile_approx`` (a Greenwald-Khanna summary), which
  always returns one of the observed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PORT_VISIT = "port_visit"


def approx_port_vessels(events: DataFrame, lg_k: int = 14) -> DataFrame:
    visits = events.filter((F.col("EventType") == PORT_VISIT) & F.col("PortId").isNotNull())
    month = F.trunc(F.to_date("StartTime"), "month").alias("month")
    return visits.groupBy("PortId", month).agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("VesselId", lg_k)).cast(T.DoubleType()).alias("vessels_estimate"),
    )


def approx_stay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    d = F.col("DurationHours")
    visits = events.filter((F.col("EventType") == PORT_VISIT) & F.col("PortId").isNotNull() & (d > 0))
    quantiles = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return visits.groupBy("PortId").agg(F.count(F.lit(1)).alias("visits"), quantiles.alias("q")).select(
        "PortId",
        "visits",
        F.col("q")[0].cast(T.DoubleType()).alias("median_hours"),
        F.col("q")[1].cast(T.DoubleType()).alias("p90_hours"),
    )
