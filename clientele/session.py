"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clientele", extra: dict | None = None) -> SparkSession:
    """A session tuned for these analyses: adaptive execution on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured; only a local-mode session
    (one machine) gets a fresh private folder when none is set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clientele-"))
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique output folder under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a stream over ``source`` keeps its state from run to run.

    It lies in ``spark.checkpoint.dir`` itself, since the session's own folder below that
    changes with every session. Without that setting the state lasts as long as the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/streams/{name}-{digest}"
