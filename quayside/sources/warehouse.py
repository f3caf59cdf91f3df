"""Tables the jobs maintain in a folder of Parquet files.

Three write patterns cover every stored result:

* dated snapshots, one sub-folder per run time, replaced one run date at a time
  (other dates stay);
* whole tables replaced on each run (summaries, dashboard tables);
* versioned tables for the event fact: each merge writes a complete new version
  folder and readers take the newest version whose write committed
  (``_SUCCESS`` present), so a failed merge never leaves a half-written table.

Listing and existence checks go through the Hadoop FileSystem of the path, so
the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.functions.columns import parse_as_of

SNAPSHOT_COLUMN = "snapshot"
VERSION_PREFIX = "version="


def snapshot_key(as_of: str | dt.datetime) -> str:
    """Folder-safe name of a run time, e.g. 20241031T000000Z."""
    return parse_as_of(as_of).astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file onto ``target``, replacing what is there (an overwriting rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(src, dst, options)


class Warehouse:
    """A folder of named tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def move_over(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, replacing an existing file in one step."""
        move_over(self.spark, source, target)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def children(self, path: str) -> list[str]:
        fs, hpath = self._fs_path(path)
        if not fs.exists(hpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    # -- dated snapshots ------------------------------------------------------
    def snapshot_path(self, table: str, as_of: str | dt.datetime) -> str:
        return f"{self.path(table)}/{SNAPSHOT_COLUMN}={snapshot_key(as_of)}"

    def replace_snapshot(self, table: str, rows: DataFrame, as_of: str | dt.datetime) -> DataFrame:
        """Replace the rows of one run date, leaving other dates; an empty result empties that date."""
        target = self.snapshot_path(table, as_of)
        rows.write.mode("overwrite").parquet(target)
        return self._read(target, rows.schema)

    def read_snapshot(self, table: str, as_of: str | dt.datetime, schema: T.StructType) -> DataFrame:
        return self._read(self.snapshot_path(table, as_of), schema)

    def read_snapshots(self, table: str, schema: T.StructType) -> DataFrame:
        """All stored run dates of a snapshot table."""
        base = self.path(table)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(f"{base}/{SNAPSHOT_COLUMN}=*")
        )

    # -- whole tables ---------------------------------------------------------
    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a whole table (summaries, dashboard tables)."""
        rows.write.mode("overwrite").parquet(self.path(table))
        return self._read(self.path(table), rows.schema)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows; the first append creates the table."""
        rows.write.mode("append").parquet(self.path(table))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read(self.path(table), schema)

    # -- versioned tables -----------------------------------------------------
    def versions(self, table: str) -> list[int]:
        found = []
        for name in self.children(self.path(table)):
            if name.startswith(VERSION_PREFIX) and self.exists(f"{self.path(table)}/{name}/_SUCCESS"):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def commit_version(
        self, table: str, rows: DataFrame, partition_by: list[str] | None = None, sort_by: list[str] | None = None
    ) -> DataFrame:
        """Write a complete new version; it becomes visible only once fully written.

        ``sort_by`` orders rows inside each file so Parquet statistics can skip
        row groups for range predicates on those columns.
        """
        # Past every folder, also those of writes that never finished.
        taken = [int(n[len(VERSION_PREFIX):]) for n in self.children(self.path(table)) if n.startswith(VERSION_PREFIX)]
        number = max(taken, default=0) + 1
        target = f"{self.path(table)}/{VERSION_PREFIX}{number:06d}"
        if sort_by:
            rows = rows.sortWithinPartitions(*sort_by)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.read_version(table, rows.schema, number)

    def read_version(self, table: str, schema: T.StructType, number: int | None = None) -> DataFrame:
        if number is None:
            known = self.versions(table)
            if not known:
                raise FileNotFoundError(f"no committed version of {table}")
            number = known[-1]
        target = f"{self.path(table)}/{VERSION_PREFIX}{number:06d}"
        return self.spark.read.schema(schema).option("basePath", target).parquet(target)

    def replace_snapshots(self, table: str, rows: DataFrame, as_ofs, time_column: str = "ProcessingDate") -> DataFrame:
        """Replace several run dates in one write; run dates without rows are emptied too."""
        from pyspark.sql import functions as F

        keyed = rows.withColumn(SNAPSHOT_COLUMN, F.date_format(time_column, "yyyyMMdd'T'HHmmss'Z'"))
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT_COLUMN)
            .parquet(self.path(table))
        )
        present = set(self.children(self.path(table)))
        empty = rows.limit(0)
        for as_of in as_ofs:
            if f"{SNAPSHOT_COLUMN}={snapshot_key(as_of)}" not in present:
                empty.write.mode("overwrite").parquet(self.snapshot_path(table, as_of))
        keys = [f"{self.path(table)}/{SNAPSHOT_COLUMN}={snapshot_key(a)}" for a in as_ofs]
        stored = self.spark.read.schema(rows.schema).option("basePath", self.path(table)).parquet(*keys)
        return stored.drop(SNAPSHOT_COLUMN)
