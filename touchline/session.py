"""Spark session settings and the shared work folder.

Jobs that persist intermediate tiers, snapshots or exports write below the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so written tables survive the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (scrape times are stored
# without zone), adaptive execution for runtime re-planning of joins and skew,
# Arrow for the few Python steps (HTML tokenising), and the RocksDB state store
# so streaming state is kept on disk and in the checkpoint, not in executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "touchline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context first, then from the ``spark.checkpoint.dir``
    setting. Raises when neither is set: jobs must not fall back to a
    machine-local temporary folder on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, e.g. ``work_path(spark, 'gold', 'fixtures')``."""
    return "/".join([checkpoint_root(spark), "touchline", *parts])


def new_run_id() -> str:
    """A fresh identifier for one run's output folders."""
    return uuid.uuid4().hex[:12]
