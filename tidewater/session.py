"""Session settings and shared work folders.

Jobs that must write intermediate or final tables put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system such as
HDFS or an object store), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit large inputs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed joins.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_scale_conf(spark: SparkSession) -> None:
    """Set the runtime options of ``SCALE_CONF`` on a running session."""
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a cluster job must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidewater/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` in the checkpoint folder and return the reloaded plan.

    Used by iterative jobs so that each round starts from a short plan.
    Reliable checkpoints survive the loss of executors.
    """
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    # Writing a checkpoint runs the plan again after the eager count; keeping
    # the rows for that one write saves computing them twice.
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
