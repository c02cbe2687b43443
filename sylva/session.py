"""Session helpers: shared checkpoint / work folders and table access."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Rows of one task where a task holds its rows in memory.
TASK_ROWS = 1 << 17


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without the setting is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="sylva-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Jobs write their intermediate and output tables here; each call gets a
    new folder, so no run overwrites or deletes another run's files.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/sylva-work/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_spread_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of rows that are costly to parse.

    A table in fewer scan splits than the session has cores is dealt out to
    all of them.  The plan is a bare scan, so counting its splits runs no job.
    """
    table, cores = read_table(spark, data_dir, name), spark.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table


def task_count(rows: DataFrame) -> int:
    """Tasks for work that holds its rows in memory: one per ``TASK_ROWS`` rows, and no core idle."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def store(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder and return the stored table."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan contains a nondeterministic step (partition ids,
    monotonically increasing ids) whose result must be read more than once,
    and before iterative work, so a lost executor recomputes from stored
    data rather than from a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
