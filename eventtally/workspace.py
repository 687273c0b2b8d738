"""Where jobs write their tables and streaming checkpoints.

Outputs and checkpoints go under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster is storage every executor and a
restarted driver can reach. Only when the session names none is one chosen
here, under the session's warehouse folder, and registered as the checkpoint
folder so the rest of the session agrees. A run that stands alone writes into a
new, uniquely named subfolder, so a rerun never reads or overwrites another run's
files. A job that goes on where it stopped has a home of its own.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventtally.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = posixpath.join(warehouse, "_eventtally")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return posixpath.join(work_root(spark), job, f"run-{uuid.uuid4().hex}")


def job_home(spark: SparkSession, job: str, table: str) -> str:
    """The folder of ``job`` over one input table, the same for every call. A
    table that is a single file can't grow, so another file of that name, by its
    size or time, is another table."""
    found = files.status(spark, table)
    name = table if found.isDirectory() else f"{table} {found.getLen()} {found.getModificationTime()}"
    return posixpath.join(work_root(spark), "jobs", job, hashlib.sha256(name.encode()).hexdigest()[:16])


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, kept in the shared checkpoint folder and cut off
    from the plan that made them, so a lost executor costs no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()
