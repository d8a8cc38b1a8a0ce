"""Session helpers: building a local session and finding shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "classifykit") -> SparkSession:
    """Create (or reuse) a session tuned for this library.

    Adaptive execution re-plans joins and shuffle sizes at run time and splits
    skewed partitions; the UI stays off because jobs run unattended.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CLASSIFYKIT_DRIVER_MEMORY", "16g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables under the cluster's checkpoint folder.

    The checkpoint folder named by ``spark.checkpoint.dir`` is shared by all
    executors, so tables written there survive the loss of any one of them.
    It must be configured; a machine-local temporary folder would not be
    visible to other executors.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    base = base.rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when the
    cluster configured none (local runs and tests)."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = spark.sparkContext.getCheckpointDir()
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured this is ``checkpoint()``: the rows are
    written to shared storage, so later phases neither recompute nor re-plan
    them and they survive the loss of an executor. Without one, the rows are
    persisted (memory, then disk) and computed once.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
