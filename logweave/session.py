"""Session helpers: the shared scratch folder and partition sizing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system every executor can reach). Only a local-mode session without the
    setting gets a private folder, so tests and single-machine runs work.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logweave-checkpoint-")
        spark.conf.set(_CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder so "
        "intermediate tables survive the loss of an executor"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the scratch root for one intermediate table."""
    return f"{scratch_root(spark)}/logweave/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Like ``scratch_path``, deleted when the driver's JVM ends."""
    path = scratch_path(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def _write(df: DataFrame, path: str):
    """Write one intermediate table; returns its folder and file system."""
    spark = df.sparkSession
    # With the result written, nothing needs the shuffle files behind it any more.
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.select("*").write.mode("errorifexists").parquet(path, compression="zstd")
    finally:
        spark.conf.unset(_CLEAN_SHUFFLES) if before is None else spark.conf.set(_CLEAN_SHUFFLES, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The written table cuts the lineage and survives executor loss. Its files are
    deleted when the driver's JVM ends.
    """
    path = scratch_path(df.sparkSession, purpose)
    folder, files = _write(df, path)
    files.deleteOnExit(folder)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``materialize``, for tables that are not needed after the block: they are deleted at its end."""
    made = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        made.append(_write(df, path))
        return spark.read.parquet(path)

    try:
        yield keep
    finally:
        for folder, files in made:
            files.delete(folder, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    For loops that build on their own last result. Spark's cleaner removes the
    files with the DataFrame where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    root = scratch_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()
