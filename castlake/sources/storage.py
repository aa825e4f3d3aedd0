"""Folders on the cluster's shared file system.

Jobs that write results take their target folders as arguments. Jobs that
need scratch space (checkpoints, staged output) take it from the folder the
cluster names in ``spark.checkpoint.dir``, so every executor and a restarted
driver see the same files. Folder operations go through Hadoop's FileSystem
API, so they work on HDFS, object stores and local disks alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and staged output in the session configuration"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def fresh_dir(base: str, prefix: str) -> str:
    """A new, unused folder name under ``base``; nothing is created yet."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if the folder does not exist."""
    fs, p = _path(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one file-system operation; ``dst`` must not exist."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def publish(spark: SparkSession, staging: str, target: str) -> None:
    """Put a finished folder in the place of ``target``; an old one is moved aside, and back if the new one cannot follow."""
    aside = None
    if exists(spark, target):
        aside = fresh_dir(target.rstrip("/") + ".replaced", "run")
        rename(spark, target, aside)
    try:
        rename(spark, staging, target)
    except Exception:
        if aside:
            rename(spark, aside, target)
        raise
