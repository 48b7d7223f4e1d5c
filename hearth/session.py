"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: state, outboxes and lineage cuts go
under the shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# splitting, and last-write-wins map keys for merged metadata.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session.

    A SparkContext without a checkpoint folder is pointed at the shared one,
    so lineage cuts (``DataFrame.checkpoint``) land where all executors see them.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    return spark


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # a remote session has no local SparkContext and manages checkpoints on its server
        return None


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or else one in the warehouse."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return (value or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shared").rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of a job; outputs are published there, never overwritten."""
    return f"{shared_dir(spark)}/hearth/{job}/{run_id or uuid.uuid4().hex}"
