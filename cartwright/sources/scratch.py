"""Shared working folders.

Intermediate tables (lineage cuts, merge staging) and the outputs of the
self-contained report functions go under the shared folder the session names
in ``spark.checkpoint.dir``, never a machine-local temporary folder, so any
executor can read them back after another one is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder (not created yet)."""
    return f"{shared_root(spark)}/cartwright/{label}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of a path, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created with :func:`new_folder`."""
    if "/cartwright/" not in path:
        raise ValueError(f"refusing to delete a folder this library did not create: {path}")
    fs, hpath = hadoop_fs(spark, path)
    fs.delete(hpath, True)


class Materialized:
    """A DataFrame written once as Parquet to the shared folder and read back.

    This cuts lineage: later actions scan the written table instead of
    recomputing joins and shuffles, and a lost executor only costs a re-read.
    Use as a context manager to remove the table when done.
    """

    def __init__(self, df: DataFrame, label: str, partition_by: str | None = None):
        self.spark = df.sparkSession
        self.path = new_folder(self.spark, label)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def close(self) -> None:
        remove_own_folder(self.spark, self.path)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.close()
