"""Where jobs keep their own files: checkpoints, snapshot tables, table versions.

Everything a job writes for itself goes under the folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), which every executor can
reach. On a cluster a job never invents a machine-local folder: when neither setting exists
it stops with an error that says which setting to give. In local mode driver and executors
share one machine, so a new temporary folder there serves when nothing is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables, from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, named after ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file, the folder or everything that the glob ``path`` names."""
    fs, jpath = _fs(spark, path)
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in fs.globStatus(jpath) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created; callers pass only paths they made themselves."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
