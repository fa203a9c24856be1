"""Batch jobs over landed order files.

* :func:`ingest_feed` — parse landed lines, write quarantined lines to their
  own table and the cleaned accepted orders to an orders table.
* :func:`write_order_history` — write every state of the landed orders with its
  time span to a history table.
* :func:`upsert_orders_into` — merge the latest landed version of each order
  into an orders table in place, writing only those versions
  (:func:`upsert_orders` writes the merged table to a new location instead).
* :func:`refresh_enriched` — after an upsert, rewrite only the year/month
  partitions of the enriched dataset that hold a changed order, before or
  after the change.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import enrichment, feed, key_marks
from cartwright.plans import order_table
from cartwright.plans.batch_job import with_calendar_partitions
from cartwright.sources import sinks
from cartwright.sources.scratch import Materialized
from cartwright.tables import CLEAN_ORDER_COLUMNS


def ingest_feed(feed_lines: DataFrame, orders_path: str, quarantine_path: str) -> None:
    """Write the quarantine table and the accepted, cleaned orders; both are replaced."""
    sinks.write_table(feed.quarantine(feed_lines), quarantine_path)
    sinks.write_table(feed.ingest_clean(feed.accepted(feed_lines)), orders_path)


def write_order_history(feed_lines: DataFrame, path: str) -> None:
    """Replace the history table at ``path`` by every state that the landed orders went through."""
    sinks.write_table(feed.version_history(feed.versions(feed_lines)), path)


def upsert_orders(target: DataFrame, feed_lines: DataFrame, path: str) -> None:
    """Write ``target`` with every order that has a landed version replaced by its latest."""
    latest = feed.latest_versions(feed.versions(feed_lines))
    sinks.write_table(feed.upsert(target, latest).select(*CLEAN_ORDER_COLUMNS), path)


def upsert_orders_into(target_path: str, feed_lines: DataFrame) -> None:
    """Merge the latest landed version of each order into the orders table in place.

    The table at ``target_path`` is one of :mod:`cartwright.plans.order_table`.
    Every row of an order id with a landed version is replaced by that version
    and new order ids are inserted.  Running it again with the same or an older
    feed changes nothing.
    """
    order_table.append_versions(feed.latest_versions(feed.versions(feed_lines)), target_path)


def _partition_key(year: F.Column, month: F.Column) -> F.Column:
    """One integer per (year, month) partition; the NULL partition is -1."""
    return F.coalesce(year * F.lit(100) + month, F.lit(-1))


def _key_of(year, month) -> int:
    return -1 if year is None else year * 100 + month


def refresh_enriched(
    spark: SparkSession,
    dataset_path: str,
    orders: DataFrame,
    enriched_for: Callable[[DataFrame], DataFrame],
    changed_order_ids: DataFrame | None = None,
) -> list[tuple]:
    """Rewrite the partitions of ``dataset_path`` in which a changed order's rows differ.

    ``orders`` are all orders after the change, and ``enriched_for`` gives the
    enriched rows of some of them.  The rows of ``changed_order_ids`` are built
    anew and compared by count and sum of hashes with what the dataset holds, so
    a rerun finds no difference and writes nothing.  A partition with a difference
    is written again from the new rows and the dataset's rows of all other orders,
    which are copied file by file without a shuffle; one left with no rows holds an
    empty file.  Each refresh adds a file with the new rows to such a partition.

    Without ``changed_order_ids`` all orders are built anew and compared.  That
    costs a full enrichment, and repairs a dataset whose last refresh stopped while
    partitions were being swapped.  Only partition keys, at most one per calendar
    month, are gathered on the driver.  Returns the touched keys.
    """
    row_hash = F.xxhash64(*enrichment.ENRICHED_COLUMNS).cast("decimal(38,0)")
    key = _partition_key(F.col("year"), F.col("month"))

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("order_id", "year", "month", F.lit(sign).alias("n"), (row_hash * F.lit(sign)).alias("h"))

    with ExitStack() as stack:
        orders = orders.select(*CLEAN_ORDER_COLUMNS)
        if changed_order_ids is not None:
            changed = key_marks.mark_keys(changed_order_ids, "order_id")
            marks = stack.enter_context(Materialized(changed, "changed-orders"))
            orders = key_marks.marked(orders, marks, "order_id")
        orders = stack.enter_context(Materialized(orders, "orders"))
        new_rows = with_calendar_partitions(enriched_for(orders).select(*enrichment.ENRICHED_COLUMNS))
        data_schema = new_rows.drop(*sinks.PARTITION_COLUMNS).schema
        new_rows = stack.enter_context(Materialized(new_rows, "new-rows"))
        stored = sinks.read_partitioned(spark, dataset_path, data_schema)
        old_rows = stored if changed_order_ids is None else key_marks.marked(stored, marks, "order_id")
        differing = (
            signed(old_rows, -1)
            .unionByName(signed(new_rows, 1))
            .groupBy("year", "month", "order_id")
            .agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
            .where((F.col("n") != 0) | (F.col("h") != 0))
        )
        touched = [(r["year"], r["month"]) for r in differing.select("year", "month").distinct().collect()]
        touched.sort(key=lambda k: (k[0] is None, k))
        if not touched:
            return []
        in_touched = key.isin([_key_of(*k) for k in touched])
        rows = new_rows.where(in_touched).hint("rebalance", *sinks.PARTITION_COLUMNS)
        if changed_order_ids is not None:
            rows = key_marks.unmarked(stored.where(in_touched), marks, "order_id").unionByName(rows)
        written = Observation()
        counts = [F.count_if(key == F.lit(_key_of(*k))).alias(str(_key_of(*k))) for k in touched]
        with sinks.small_splits(spark):
            sinks.overwrite_partitions(rows.observe(written, *counts), dataset_path)
        for year, month in touched:
            if not written.get[str(_key_of(year, month))]:
                sinks.empty_partition(spark, dataset_path, data_schema, {"year": year, "month": month})
    return touched
