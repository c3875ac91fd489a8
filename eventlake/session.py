"""Session settings and run folders.

All event times are UTC instants and serving bounds are zone-less UTC, so
every job pins the session time zone to UTC before it builds a plan.
Streaming tables and checkpoints go under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); a local session without one gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and microsecond Parquet timestamps."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which
    is then set as the context's checkpoint folder. On a cluster the setting
    is required, because a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming tables and checkpoints "
                "need a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job (tables, checkpoints, staging)."""
    return f"{checkpoint_root(spark)}/eventlake/{name}-{uuid.uuid4().hex[:12]}"
