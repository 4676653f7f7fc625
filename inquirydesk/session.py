"""Spark session helpers and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or publish intermediate tables need a folder that
every executor can reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
we read it from the session and never invent a machine-local one there.  Only a local-mode session
without the setting (a developer laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "inquirydesk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the session settings every job relies on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Searching texts takes long for their size, so shuffled texts are dealt over more tasks than there are cores.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))
    # Plans over checkpointed or cached inputs can print very long; cap what is rendered.
    spark.conf.set("spark.sql.maxPlanStringLength", str(1 << 20))
    ensure_checkpoint_dir(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session config if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        key = sc.applicationId
        configured = _LOCAL_WORK_DIRS.get(key) or tempfile.mkdtemp(prefix="inquirydesk-ckpt-")
        _LOCAL_WORK_DIRS[key] = configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself (published slices, landing files)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    key = spark.sparkContext.applicationId + ":work"
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="inquirydesk-work-")
    return _LOCAL_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
