"""Spark session and checkpoint helpers.

Jobs take an existing session; ``build_session`` is for command-line runs and
tests.  Adaptive execution is on so that shuffle partitions are coalesced and
skewed joins split at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "costline",
                  driver_memory: str = "8g") -> SparkSession:
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    When none is set, a session on one machine gets a temporary folder; on a cluster, where executors
    could not share it, this is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="costline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, root: str | None = None, name: str = "run") -> str:
    """A fresh folder for one run's outputs, under ``root`` or the shared checkpoint folder."""
    base = root or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame reliably (to the shared checkpoint folder), cutting its lineage.

    The frame is persisted while it is checkpointed, so writing the checkpoint files reads the
    persisted blocks instead of computing the plan a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
