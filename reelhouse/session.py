"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this application.

    Everything a job materialises (checkpoints, scratch warehouses, report
    folders) goes below it, so every executor can read it back after a task
    or executor is lost.  The folder is configured by whoever runs the
    session; only a local-mode session without one gets a temporary folder,
    since there all executors share this machine.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode every executor is a thread of this process, so a
        # folder on this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder that all "
            "executors can read, e.g. --conf spark.checkpoint.dir=hdfs:///checkpoints"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path below the shared folder (not yet created)."""
    name = "-".join([*parts, uuid.uuid4().hex[:12]]) if parts else uuid.uuid4().hex
    return f"{shared_dir(spark)}/reelhouse/{name}"
