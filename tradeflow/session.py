"""Session settings and shared work folders.

Jobs that write intermediate tables, checkpoints or stores put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on
a real cluster), so that every executor and a restarted driver can see them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, AQE for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion).
JOB_CONFS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # an object with a repeated key is valid JSON
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session."""
    for key, value in JOB_CONFS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without one
    (a test or a laptop run) gets a fresh local folder; any other session
    without it is refused, since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a file system shared by all executors")
        root = tempfile.mkdtemp(prefix="tradeflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run; its first writer creates it."""
    return checkpoint_root(spark).rstrip("/") + f"/tradeflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table inside a data folder."""
    return data_dir.rstrip("/") + f"/{name}.parquet"


def balanced(df, *cols: str):
    """Ask for output tasks grouped by ``cols`` before a partitioned write.

    A ``rebalance`` hint: rows of one partition value go to the same tasks, so
    each partition folder gets few files instead of one per task, and AQE
    splits a hot value into several tasks and coalesces small ones into
    advisory-size files.
    """
    return df.hint("rebalance", *cols)
