"""Spark session helpers and the shared working folder.

Jobs that store tables, cut lineage or keep streaming checkpoints use the
shared folder the cluster names in ``spark.checkpoint.dir``.  On a cluster it
must be set (a machine-local folder would be lost with its executor); only a
local session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without spark.checkpoint.dir keeps its private folder
# (spark.checkpoint.dir itself cannot be changed once the session runs).
LOCAL_FALLBACK_CONF = "adlake.local.shared.dir"


def local_session(app: str = "adlake", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (tests, laptops)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from the session's settings."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_FALLBACK_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="adlake-")
        spark.conf.set(LOCAL_FALLBACK_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/adlake/{name}/{uuid.uuid4().hex}"
