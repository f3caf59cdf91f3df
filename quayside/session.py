"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, runtime re-planning
# (adaptive joins, skew splitting, partition coalescing) and Arrow transfer
# for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Shuffles start with about one partition per 256 MiB of input (adaptive
    execution coalesces small ones and splits skewed ones), scans read 256 MiB
    splits, and joins broadcast only sides measured at run time to be small.
    """
    partitions = max(200, min(100_000, input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str | None = "local[*]", app_name: str = "quayside", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; every date, hour and month is taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``.  Only when the session has none and runs
    in local mode is a private folder created and registered as the checkpoint
    folder; a cluster without the setting is an error, because a node-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="quayside-")
    sc.setCheckpointDir(root)
    return root


def warehouse_dir(spark: SparkSession) -> str:
    """Folder of the tables the jobs maintain (snapshots, facts, dashboards)."""
    explicit = spark.conf.get("spark.quayside.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/warehouse"


_SHIPPED: set[int] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (for pandas-backed steps).

    Clusters that install the package on every node need nothing; otherwise the
    package source is zipped once per application on the driver and added with
    ``addPyFile``, which serves it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    with _SHIP_LOCK:  # jobs of one run may be submitted from several threads
        if id(sc) in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="quayside-lib-"), "quayside.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _dirs, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _SHIPPED.add(id(sc))
