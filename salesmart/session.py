"""Session helpers: UTC time zone and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "salesmart") -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and partition counts at run time, which is
    what keeps broadcast decisions tied to measured sizes.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the exports are UTC; calendar dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage-cutting tables, stream checkpoints and history refreshes
    below it, so it must be visible to every executor.  The session's setting is
    used when present; only a local-mode session without one gets a private
    scratch folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="salesmart-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the shared folder, unique to this run."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written to ``path``; only a missing path counts as absent, other errors are raised."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
