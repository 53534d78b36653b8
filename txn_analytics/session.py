"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, side outputs and lineage cuts below it, so every
    executor and a restarted driver see the same files. On a cluster the setting is
    required. Only a local-mode session without it gets a private temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="txn-analytics-")
    sc.setCheckpointDir(path)
    return path


_run_dirs: set[str] = set()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared work dir for one run of one job."""
    path = f"{shared_work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
    _run_dirs.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_run_dir` gave to this process, and no other."""
    if path not in _run_dirs:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _run_dirs.remove(path)
