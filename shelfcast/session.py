"""Spark session helpers: a tuned local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "shelfcast",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so Spark coalesces small shuffles and splits skewed ones at run time; the
    session time zone is UTC so dates and arrival times are read the same everywhere; Kryo
    serialises the tree learner's statistics faster than Java serialisation; the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for saved tables, checkpoints and streaming progress.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session without that setting gets a fresh temporary folder, which is
    then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of a job, unique per call."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
