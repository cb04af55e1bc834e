"""Spark session settings and the shared working folder.

Every job in this package is a lazy DataFrame plan, so the only session
settings that matter are the ones that shape execution: adaptive query
execution (runtime coalescing, skew-join splitting, broadcast conversion),
a UTC session zone so zone-less timestamps never shift, and Arrow for the
few pandas-backed steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package should carry.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints this session wrote are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Sizing for a large cluster: input splits and post-shuffle partitions of a
# few hundred megabytes, many shuffle partitions for adaptive execution to
# coalesce, and skewed partitions split once they are five times the median.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    # Streaming state (daily totals per station and pollutant) kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "airspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``cluster`` adds the sizing for large inputs (``CLUSTER_CONF``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which
    every executor can reach. On a cluster it must be configured: a folder
    on one machine's disk would lose its contents with that machine. Only a
    single-machine session (``local[...]`` master) without one gets a new
    temporary folder, as tests and trials need.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airspark-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "jobs", f"{job}-{uuid.uuid4().hex[:12]}")


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so zone-less times never shift."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpointed(df):
    """``df`` computed once and stored in the shared checkpoint folder.

    For small intermediate results that a plan reads several times (model
    tables, per-series parameters, reduced pairs): later reads take the
    stored copy instead of recomputing the upstream plan, and a lost
    executor does not force the recomputation either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
