"""Numbering rows within a group without sending a whole group to one task.

A plain ``row_number() over (partition by group order by t)`` puts every row of
a group in one task; one vessel with a large share of the events would then
bound the whole job.  Here the group is cut into buckets that follow the order
(for example the day of a timestamp): rows are numbered inside each
(group, bucket), and each bucket gets the row count of the earlier buckets of
its group as an offset.  The offset step works on one row per (group, bucket),
so a group contributes at most as many rows there as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_within_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    bucket: Column,
    out: str = "seq",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``group`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a group (e.g. the UTC
    day of the first ordering timestamp).
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    numbered = tagged.withColumn("_local", local).join(offsets, [group, "_bucket"])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast(T.IntegerType())).drop(
        "_bucket", "_local", "_offset"
    )


def with_previous(df: DataFrame, group: str, order: list[Column], bucket: Column, columns: list[str]) -> DataFrame:
    """Add ``previous``: ``columns`` of the row before, per ``group`` in ``order``; NULL for the first.

    ``bucket`` must never decrease along ``order``.  The last row of each bucket is carried to the next bucket that has
    rows, by a window over one row per bucket.
    """
    tagged = df.withColumn("_bucket", bucket)
    values = F.struct(*columns)
    last = tagged.groupBy(group, "_bucket").agg(F.max_by(values, F.struct(*order)).alias("_last"))
    carried = last.select(group, "_bucket", F.lag("_last").over(Window.partitionBy(group).orderBy("_bucket")).alias("_carried"))
    before = F.lag(values).over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return tagged.withColumn("_before", before).join(carried, [group, "_bucket"]).withColumn(
        "previous", F.coalesce("_before", "_carried")
    ).drop("_bucket", "_before", "_carried")
