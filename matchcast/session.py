"""Session helpers: where jobs write their outputs, and a local session for tests and tools."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  When that setting is unset and the
    session runs in local mode (tests, notebooks), a fresh folder is created and registered
    as the checkpoint directory; on a cluster an unset setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="matchcast-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, under the shared output folder."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "matchcast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def checkpointed(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared output folder."""
    output_root(df.sparkSession)
    return df.checkpoint()
