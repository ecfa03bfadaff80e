"""Session settings and the shared folders every job writes into.

Jobs never invent a machine-local scratch folder.  Intermediate tables,
models and stream checkpoints live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system in production), or under
``fraudscope.output.dir`` when a deployment wants outputs elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "fraudscope.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a production session should carry; tests and the bench apply them
# when they build their own session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them, so that long-lived streams do not fill the disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running fraudscope jobs"
            )
        # A single-machine session has no shared storage: use a fresh folder of its own.
        value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="fraudscope-local-"))
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, models and checkpoints."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_root(spark) + "/fraudscope"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique across runs and hosts."""
    return f"{output_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder shared by runs, such as a model registry or a run log."""
    return f"{output_root(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Point the session at ``folder`` for checkpoints unless one is already set."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder
