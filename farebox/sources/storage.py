"""Where jobs keep their outputs: the shared folder the cluster names in spark.checkpoint.dir."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this is the shared folder named by spark.checkpoint.dir. Only a
    local-mode session without that setting gets a fresh local folder, which is
    then registered as its checkpoint folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    local = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/farebox/{job}/{uuid.uuid4().hex}"
