"""Delimited-text sinks and scans (UTF-8, comma, double-quote quoting, backslash escape).

``write_delimited`` writes a folder of part files in parallel; that is the form
for event-level data.  ``write_single_csv`` produces one named file and is meant
for bounded outputs (a run report, a per-port summary): a single file has a
single writer, so it is never used for data that grows with the events.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.warehouse import move_over

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "encoding": "UTF-8",
    # Keep NULL and empty strings apart: NULL is written as nothing, '' as "".
    "nullValue": None,
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Text is kept exactly as it is, leading and trailing spaces included.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


NULL_MARKER = "\u0000"


def _writer(df: DataFrame, quote_all: bool):
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    return writer


def write_delimited(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite ``path`` with part files written in parallel, each with a header.

    NULL is written as an empty field and '' as ``""``; with ``quote_all`` every
    value is quoted, so NULL and '' are no longer told apart.
    """
    _writer(df, quote_all).csv(path)


def write_single_file(df: DataFrame, path: str, fmt: str = "csv", quote_all: bool = False) -> None:
    """Overwrite ``path`` with exactly one file (bounded outputs only): ``csv`` or ``json``."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.staging-{uuid.uuid4().hex}")
    if fmt == "csv":
        _writer(df.coalesce(1), quote_all).csv(staging.toString())
    else:
        df.coalesce(1).write.mode("overwrite").json(staging.toString())
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    move_over(spark, parts[0].toString(), target.toString())
    fs.delete(staging, True)  # the staging folder was made above, in this run


def write_single_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite ``path`` with exactly one delimited file (bounded outputs only)."""
    write_single_file(df, path, "csv", quote_all)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited files under ``path`` (recursively) by header name, then cast to ``schema``.

    Spark binds a declared CSV schema by position, so the text is read as
    strings under its header names and each declared column is cast by name.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    for key, value in CSV_OPTIONS.items():
        if value is not None and key != "emptyValue":
            reader = reader.option(key, value)
    # An unquoted empty field is NULL, a quoted one ("") the empty string: the
    # parser yields nullValue for the first and emptyValue for the second, so a
    # marker that cannot occur in text keeps the two apart.
    reader = reader.option("nullValue", NULL_MARKER).option("emptyValue", "")
    header = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(path).columns
    text_schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    raw = reader.option("multiLine", "true").schema(text_schema).csv(path)
    casts = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            casts.append(F.to_timestamp(c, CSV_OPTIONS["timestampFormat"]).alias(field.name))
        else:
            casts.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*casts)
