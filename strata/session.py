"""Session helpers: building a session and finding the shared folder.

Jobs that write tables, or cut lineage, use the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the running session; only a local
session without one gets a private folder, so tests and single-machine runs
work without setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

APP_NAME = "strata"


def build_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the layer jobs: UTC clock, AQE with skew-join
    splitting, no web UI."""
    builder = SparkSession.builder.appName(APP_NAME)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table in a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir}/{name}.parquet"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` write under the shared folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
