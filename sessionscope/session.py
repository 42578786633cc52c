"""Session settings and the shared work folder.

Jobs that must cut lineage (iterative graph steps, exact ranking) or write
intermediate tables use the folder named by ``spark.checkpoint.dir``; on a
cluster that must be a shared, reliable file system, never a machine-local
temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins
# from real shuffle sizes, splits skewed join partitions even when that costs
# an extra shuffle, and coalesces small partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Where neither is set, a master that
    runs everything in one process gets a temporary folder; on a cluster it is
    an error, because a local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[.*\])?", sc.master):
        folder = tempfile.mkdtemp(prefix="sessionscope-")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the work folder for one run of one job."""
    return f"{work_dir(spark)}/sessionscope/{purpose}-{uuid.uuid4().hex}"
