"""The current orders table: plain Parquet to which landed order versions are appended.

A merge writes only its own rows, and readers take each order's latest version.
The same or an older set of versions appended again therefore changes nothing,
so a merge that stopped half way is simply repeated.  When the appended rows
have piled up, :func:`rewrite_orders` writes the table anew into another folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import feed
from cartwright.tables import CLEAN_ORDER_COLUMNS, VERSIONED_ORDER_SCHEMA


def create_orders(orders: DataFrame, path: str) -> None:
    """Write the first rows of a new table, for example the clean orders; any landed version replaces them."""
    missing = [f for f in VERSIONED_ORDER_SCHEMA if f.name not in CLEAN_ORDER_COLUMNS]
    unversioned = [F.lit(None).cast(f.dataType).alias(f.name) for f in missing]
    orders.select(*CLEAN_ORDER_COLUMNS, *unversioned).write.parquet(path)


def append_versions(latest: DataFrame, path: str) -> None:
    """Add landed order versions, as :func:`cartwright.operators.feed.latest_versions` returns them."""
    latest.select(*VERSIONED_ORDER_SCHEMA.fieldNames()).hint("rebalance").write.mode("append").parquet(path)


def _first_and_latest(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of orders that never landed, and the latest version of each order that did."""
    rows = spark.read.schema(VERSIONED_ORDER_SCHEMA).parquet(path)
    latest = feed.latest_versions(rows.where(F.col("arrived_at").isNotNull()))
    first = rows.where(F.col("arrived_at").isNull())
    return first.join(latest.select("order_id"), "order_id", "left_anti"), latest


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """The orders as they stand: each by its latest landed version, the others as first written."""
    first, latest = _first_and_latest(spark, path)
    return first.unionByName(latest).select(*CLEAN_ORDER_COLUMNS)


def rewrite_orders(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the table to ``new_path`` without the versions that later ones replaced."""
    first, latest = _first_and_latest(spark, path)
    first.unionByName(latest).select(*VERSIONED_ORDER_SCHEMA.fieldNames()).hint("rebalance").write.parquet(new_path)
