"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# dates derived from epoch values are computed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, input_bytes: int) -> dict:
    """Settings for a large cluster, sized from its cores and the bytes a job reads.

    Shuffles start with enough partitions for about 128 MB each (at least
    three waves of tasks) and adaptive execution coalesces small ones at run
    time; scans split files into 256 MB slices.
    """
    partitions = max(3 * total_cores, input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }


def build_session(app_name: str = "fraudlens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below this
    folder, so every executor (and a restarted driver) can read them back.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if required:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return None
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for staged tables, on storage the cluster shares.

    Below ``spark.checkpoint.dir``. A cluster must have that setting; only a
    session that runs in one local process falls back to its warehouse folder.
    """
    in_process = re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None
    root = checkpoint_root(spark, required=not in_process)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)
