"""Session-level helpers: time zone, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pin_utc(spark: SparkSession) -> None:
    """Event times are box wall-clock text with no zone; read and print them as UTC
    so that day boundaries never move with the host's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is taken from the session (`spark.checkpoint.dir`, or the context's
    checkpoint folder). A cluster names one; without it a cluster run fails
    here rather than writing to one machine's disk. Only a local-mode session
    with no folder set gets a fresh private folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a folder all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="viewlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcast only after checking it holds at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. Beyond the bound the frame is
    returned unmarked, so the join falls back to a shuffle join (and adaptive
    execution may still broadcast it from runtime statistics).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over every core.

    A scan that yields fewer partitions than the cluster has cores (one large
    row group, a handful of files) would run its parsing in that many tasks.
    Such a frame is redistributed round-robin; a scan that is already wide, as
    any large table is, is returned unchanged and costs no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a JVM context (Spark Connect) cannot report partitions.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Save an intermediate that several branches of a plan read, so the work
    below it runs once. It is written to the shared checkpoint folder, which
    also cuts its lineage: a lost executor re-reads it instead of recomputing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
