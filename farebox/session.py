"""Session settings and run folders shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


# Session settings suggested for large clusters.  Adaptive execution re-plans joins
# at run time, splits skewed join partitions and merges small shuffle partitions;
# the advisory and file split sizes keep tasks near a few hundred megabytes.
LARGE_CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
}


def apply_conf(spark: SparkSession, conf: dict[str, str] = LARGE_CLUSTER_CONF) -> None:
    """Set session options, for example LARGE_CLUSTER_CONF before running jobs on a cluster."""
    for key, value in conf.items():
        spark.conf.set(key, value)


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times carry no zone.  With a UTC session, casting them to timestamps,
    taking dates and hours, and writing them out all keep the wall-clock value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local session without one gets a folder of its own; a cluster must name one that all its machines share.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and tables"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_folder(spark)}/farebox/{job}-{uuid.uuid4().hex}"


def run_time() -> datetime:
    """One as-of instant for all lineage columns of a run."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints have a reliable folder; reuse the configured one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_folder(spark)}/farebox/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(df):
    """Eagerly checkpoint a DataFrame into the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
