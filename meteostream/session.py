"""Session settings and the shared working folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from meteostream.sinks.fs import make_folder

def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and result tables below it.  When the
    session names none and runs in local mode, a fresh local folder is taken and
    registered as the checkpoint directory; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="meteostream-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = base.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path
