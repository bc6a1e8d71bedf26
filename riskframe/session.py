"""Session and working-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskframe", driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on, for local runs and tests."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir`` (the configured root, which
    outlives one application, so later sessions find earlier runs), else the
    context's checkpoint folder. Only a local-mode session without one gets a
    fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="riskframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def default_buckets(spark: SparkSession) -> int:
    """Parallelism for range-bucketed computations: the shuffle partition count."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
