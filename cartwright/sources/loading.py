"""Typed loading of the source tables and the reject split.

Each table is read under its declared schema.  Rows whose first column is
NULL are rejected; the good half goes on to cleaning.  Both halves are lazy
views over one scan, so the split costs no extra pass until something
counts the rejects.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.sinks import CSV_AS_WRITTEN, write_table
from cartwright.tables import ORDER_FEED, SOURCE_TABLES, TableSpec

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under the declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir.rstrip('/')}/{spec.name}.parquet")


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec, line_breaks: bool = True) -> DataFrame:
    """Permissive CSV scan under the declared schema.

    Fields bind by position after the header line; an uncastable field
    becomes NULL and the row stays.  Values keep their spaces, quotes and line
    breaks, and an empty field is NULL.  Because a value may hold a line break,
    one file is read by one task.  With ``line_breaks=False`` every line is a row,
    and a large file is split over many tasks.
    """
    return spark.read.options(multiLine=line_breaks, **CSV_AS_WRITTEN).csv(
        path, schema=spec.schema, header=True, mode="PERMISSIVE", enforceSchema=True
    )


def read_source(spark: SparkSession, data_dir: str, spec: TableSpec, source_format: str = "parquet") -> DataFrame:
    """The source table ``<data_dir>/<name>``, from ``.parquet`` or ``.csv``.

    ``source_format`` is ``parquet``, ``csv`` or, for CSV files in which no value
    holds a line break, ``csv_lines``.
    """
    if source_format in ("csv", "csv_lines"):
        return read_csv_table(spark, f"{data_dir.rstrip('/')}/{spec.name}.csv", spec, source_format == "csv")
    if source_format != "parquet":
        raise ValueError(f"source format {source_format!r} is not 'parquet', 'csv' or 'csv_lines'")
    return read_table(spark, data_dir, spec)


def split_rejects(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)``: rejected rows have a NULL first column."""
    key = F.col(spec.key)
    return df.where(key.isNotNull()), df.where(key.isNull())


def load_tables(spark: SparkSession, data_dir: str, specs=SOURCE_TABLES) -> dict[str, tuple[DataFrame, DataFrame]]:
    """``{table name: (good, rejected)}`` for every declared source table."""
    return {spec.name: split_rejects(read_table(spark, data_dir, spec), spec) for spec in specs}


def count_rejects(spark: SparkSession, data_dir: str, specs=SOURCE_TABLES, source_format: str = "parquet") -> DataFrame:
    """One row per table: ``table_name, rows_read, good_rows, rejected_rows``.

    One aggregate per table, each a single scan of the key column.
    """
    parts = []
    for spec in specs:
        key = F.col(spec.key)
        parts.append(
            read_source(spark, data_dir, spec, source_format).agg(
                F.lit(spec.name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(key.isNotNull()).alias("good_rows"),
                F.count_if(key.isNull()).alias("rejected_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_counts(spark: SparkSession, data_dir: str, specs=SOURCE_TABLES, source_format: str = "parquet") -> DataFrame:
    """The rows of :func:`count_rejects`, counted at once, with each table's rejects logged."""
    counts = count_rejects(spark, data_dir, specs, source_format)
    rows = counts.collect()
    for row in rows:
        level = logging.WARNING if row["rejected_rows"] else logging.INFO
        log.log(level, "%s: %d of %d rows rejected", row["table_name"], row["rejected_rows"], row["rows_read"])
    return spark.createDataFrame(rows, counts.schema)


def store_rejects(spark: SparkSession, data_dir: str, output_dir: str, specs=SOURCE_TABLES, source_format: str = "parquet"):
    """Write every rejected row of each table to ``<output_dir>/<name>``, replacing what is there."""
    for spec in specs:
        _, rejected = split_rejects(read_source(spark, data_dir, spec, source_format), spec)
        write_table(rejected, f"{output_dir}/{spec.name}")
        log.info("rejected rows of %s are in %s/%s", spec.name, output_dir, spec.name)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_FEED)
