"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir``, a location every executor can
reach. The setting is read from the session (falling back to the session's
warehouse folder); nothing here picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins from measured
# sizes, coalesces small shuffle partitions and splits skewed ones; the Spark
# UI stays off.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Broadcast a join side only after its shuffle output has been measured.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # A stream lists every file of a batch again, by default each in a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aerostat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the scale settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SCALE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            found = None
    if not found:
        # No checkpoint folder configured: fall back to the session's table
        # storage folder, which a cluster also places on shared storage.
        found = spark.conf.get("spark.sql.warehouse.dir") + "/aerostat-work"
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one run's output under the shared work folder."""
    return f"{work_dir(spark)}/aerostat/{name}-{uuid.uuid4().hex[:12]}"
