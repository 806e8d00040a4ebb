"""Session settings and shared storage locations.

The application that owns the ``SparkSession`` decides its settings; the
library only reads them.  Jobs that must cut lineage or stage tables write
under the cluster's shared folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for large runs: runtime re-planning, skew splitting for
# sort-merge joins, and partition coalescing after shuffles.  Shuffles start
# with 65536 partitions (8 TB of shuffled rows at the 128 MB advisory size) and
# adaptive execution merges them down to what each stage actually produced, so
# small metric stages do not keep thousands of tiny tasks.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "65536",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lodgeflow", master: str | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line runs of the jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that the whole cluster shares, named by ``spark.checkpoint.dir``.

    A local session, whose tasks all see one disk, may leave it unset and uses
    its warehouse folder.  On a cluster that folder may be local to each
    machine, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lodgeflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder when it has no folder yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/lodgeflow/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
