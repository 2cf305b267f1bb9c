"""Where intermediate results live: the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when the cluster names none."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; streaming state and restartable jobs cannot run without one.

    A cluster must name it in ``spark.checkpoint.dir``. Only a session running in local mode, where driver and
    executors share one machine, gets a fresh temporary folder when none is set.
    """
    folder = checkpoint_dir(spark)
    if folder is not None:
        return folder
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claro-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")


def job_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job's files go: ``out_dir``, or a new folder of this run inside the shared checkpoint folder."""
    return (out_dir or f"{require_checkpoint_dir(spark).rstrip('/')}/jobs/{job}/{uuid.uuid4().hex}").rstrip("/")


def save_parts(spark: SparkSession, job: str, out_dir: str | None = None, **parts: DataFrame) -> str:
    """Write what a job gives beside its result (notices, detail rows) as Parquet tables; returns their folder."""
    folder = job_folder(spark, job, out_dir)
    for name, part in parts.items():
        part.write.parquet(f"{folder}/{name}")
    return folder


def pending_folder(folder: str) -> str:
    """A new folder beside ``folder``, which :func:`publish_folder` gives its name when all is written."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    return f"{parent}/_pending-{name}-{uuid.uuid4().hex}"


def publish_folder(spark: SparkSession, pending: str, folder: str) -> None:
    """Give a finished folder its final name in one rename, so that readers see all of it or nothing."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path(pending), path(folder)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(folder)
    if not files.rename(source, target):
        raise OSError(f"cannot rename {pending} to {folder}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a job that reads it in several branches.

    With a shared checkpoint folder this is a reliable checkpoint: the result is written there and the lineage is cut,
    so losing an executor later does not recompute it. Without one it is persisted in memory and on local disk, and
    lost blocks are recomputed from the lineage.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
