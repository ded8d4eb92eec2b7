"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every timestamp in the raw data is UTC; epoch conversion, date truncation
    and text rendering of timestamps must not depend on the host zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job-owned tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the directory set
    with ``SparkContext.setCheckpointDir``).  On a local master with no such
    setting, a folder under the session's warehouse location is used and set
    as the checkpoint directory.  On a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        path = warehouse.rstrip("/") + "/_ledgerline_checkpoints"
    sc.setCheckpointDir(path)
    resolved = sc.getCheckpointDir() or path
    return resolved.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


def scale_settings(input_bytes: int, executor_cores: int,
                   target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``executor_cores`` cores.

    The initial shuffle width gives about ``target_partition_bytes`` per task
    (and at least three tasks per core); adaptive execution then coalesces
    small partitions, splits skewed ones (a single customer can hold a large
    share of the payments) and turns joins into broadcasts only when the
    measured build side is small.
    """
    partitions = max(3 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }
