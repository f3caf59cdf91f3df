"""Relational database sink and scan through Spark's JDBC data source.

``jdbc_append`` appends in batches (10,000 rows per round trip by default) and
lets Spark create the table on first use.  ``jdbc_scan`` reads a table or a
query; with a numeric or date partition column and bounds it reads in
parallel ranges, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH = 10_000


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = WRITE_BATCH, connections: int | None = None) -> None:
    """Append ``df`` to ``table``, creating it when missing."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table (or the result of ``query``), in parallel ranges when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()
