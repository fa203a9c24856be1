"""Writers and their read-back.

* Partitioned Parquet: the enriched table by ``year``/``month``.  A full
  write replaces the whole dataset (static overwrite); a refresh replaces
  only the partitions it is given rows for (dynamic overwrite).
* Single-file CSV: a small report, one headed file.
* Plain Parquet table: side outputs such as orphaned lines.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Keep spaces at the ends of values, and double the quotes inside them instead of using backslashes.
CSV_AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}

PARTITION_COLUMNS = ("year", "month")

#: Codec of the partitioned datasets; their files are a quarter smaller than with Snappy.
COMPRESSION = "zstd"


def with_partition_schema(schema: StructType, columns=PARTITION_COLUMNS) -> StructType:
    return StructType(list(schema.fields) + [StructField(c, IntegerType(), True) for c in columns])


def write_partitioned(df: DataFrame, path: str, columns=PARTITION_COLUMNS) -> None:
    """Replace the dataset at ``path`` with ``df``, one directory per partition value.

    Rows are rebalanced on the partition columns first, so each task writes
    few partition directories; adaptive execution splits a large month into
    several files instead of one huge task.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", compression=COMPRESSION)
        .partitionBy(*columns)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, columns=PARTITION_COLUMNS) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Each task writes a file per partition that it has rows of, so ``df`` should come dealt out by partition,
    as the files of a dataset are.  ``df`` may read the dataset at ``path`` itself.
    """
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
        .partitionBy(*columns)
        .parquet(path)
    )


@contextmanager
def small_splits(spark: SparkSession):
    """Let each task read at most 32 MB of files, so that it can sort its rows for a partitioned write in memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "32m")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def partition_path(path: str, values: dict) -> str:
    """Directory of one partition, with NULL as the default partition name."""
    parts = [
        f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in values.items()
    ]
    return "/".join([path.rstrip("/")] + parts)


def empty_partition(spark: SparkSession, path: str, data_schema: StructType, values: dict) -> None:
    """Replace one partition's files by an empty file of the data schema."""
    spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(
        partition_path(path, values)
    )


def read_partitioned(spark: SparkSession, path: str, data_schema: StructType, columns=PARTITION_COLUMNS) -> DataFrame:
    """Read a partitioned dataset with its partition columns typed as INT."""
    return spark.read.schema(with_partition_schema(data_schema, columns)).parquet(path)


def read_partition(spark: SparkSession, path: str, data_schema: StructType, **values) -> DataFrame:
    """Rows of the partitions matching ``values``; only those directories are listed and read."""
    df = read_partitioned(spark, path, data_schema)
    for k, v in values.items():
        df = df.where(F.col(k).isNull() if v is None else F.col(k) == F.lit(v))
    return df


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with exactly one headed CSV file holding ``df`` in order.

    Meant for small, already reduced results (a top-k report): the rows are
    gathered into one task to produce one file.
    """
    df.coalesce(1).write.mode("overwrite").options(header=True, **CSV_AS_WRITTEN).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(multiLine=True, **CSV_AS_WRITTEN).csv(path, schema=schema, header=True, mode="PERMISSIVE")


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
