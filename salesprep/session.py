"""Session helpers: the shared work folder and lineage cuts.

Intermediate results that several later steps read are written once as
Parquet under the folder the cluster names in ``spark.checkpoint.dir``. A
written table survives the loss of any executor and cuts the lazy plan, so
later stages neither recompute nor re-shuffle it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; it must point at storage every
    executor can reach (HDFS, S3, a shared mount), never a machine-local path
    on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    The read-back frame has no lineage to the inputs: a lost executor rereads
    files instead of recomputing shuffles.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Deletes intermediate tables that the caller wrote in its own new folder and no longer reads."""
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
