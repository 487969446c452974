"""Session helpers: where jobs keep tables and checkpoints.

Every job that persists something (replaced tables, stream progress, cached
model results) writes below one shared root folder.  On a cluster that root is
the folder named by ``spark.checkpoint.dir``, which every executor can reach.
Only a local session without that setting gets a fresh private folder, so that
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, else the checkpoint
    folder already set on the SparkContext.  When neither is set and the
    session is local, a new folder is made and registered as the checkpoint
    directory; on a cluster that is an error, because a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get(_CHECKPOINT_KEY, "")
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skiffle-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """Join ``parts`` below the storage root."""
    return "/".join([storage_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A storage path that no earlier run has used."""
    return storage_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    storage_root(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check a path through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath().toString()) for status in fs.globStatus(hpath) or []]


__all__ = [
    "storage_root",
    "storage_path",
    "fresh_path",
    "ensure_checkpoint_dir",
    "path_exists",
    "matching_paths",
]
