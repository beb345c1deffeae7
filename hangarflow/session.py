"""Session settings and the shared output folder.

Jobs that write tables (typed inputs, the master view, the reconciliation, saved
models, stream sinks) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that suit every job of this library: adaptive execution so joins
#: switch to broadcast only when the runtime size of a side is under the
#: threshold, skewed shuffle partitions are split, and small ones are merged.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def scale_settings(largest_input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a cluster reading ``largest_input_bytes``.

    File splits of ``partition_bytes`` keep scan tasks a few hundred MB.  The
    initial shuffle partition count is sized so the largest line-level shuffle
    (the station/bin join when neither side fits a broadcast, and the range
    shuffle of the line lists) gets about one ``partition_bytes`` slice per
    task, never fewer than three waves of the cluster's cores; adaptive
    execution then merges the small shuffles of aggregated tables down to
    ``advisoryPartitionSizeInBytes`` and splits skewed ones.
    """
    slices = -(-largest_input_bytes // partition_bytes)
    partitions = max(3 * total_cores, slices)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(app_name: str = "hangarflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder, registered as its checkpoint dir; a
    cluster session without it is an error, since a machine-local folder would
    not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="hangarflow-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once under the shared folder, for jobs that read it several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/hangarflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def dataset_tag(path: str) -> str:
    """A short stable name for an input folder, used to key saved models."""
    import hashlib

    return hashlib.sha1((path.rstrip("/") if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:12]
