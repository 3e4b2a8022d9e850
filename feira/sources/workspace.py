"""Where jobs put their outputs and intermediate tables.

Everything a job writes on its own behalf goes under the shared folder that the
cluster names in `spark.checkpoint.dir`, so that executors on every host see it
and a lost executor never loses a committed table. Only a single-machine
(`local[...]`) session without that setting gets a private folder, because there
the local disk is the shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; jobs write their tables there"
            )
        root = tempfile.mkdtemp(prefix="feira-work-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_output(spark: SparkSession, job: str) -> str:
    """The output folder of a named job; a rerun replaces what is there."""
    return f"{work_root(spark)}/feira/{job}"


def new_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name for one run's intermediate table."""
    return f"{work_root(spark)}/feira-scratch/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder of the shared work area and read it back.

    Cuts the plan at this point: later steps read the rows instead of computing
    them again, and a lost executor does not lose them.
    """
    path = new_scratch(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
