"""The cleaned and enriched layer over one input folder, built lazily.

Each attribute is a lazy DataFrame; nothing runs until a caller acts on it,
and Catalyst prunes whatever a given report does not use.  The only eager
step is the bounded row-count check that decides whether the customer table
is broadcast.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import cleaning, enrichment, feed, key_marks, returns
from cartwright.sources.loading import read_feed, read_source, split_rejects
from cartwright.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS


class CommerceLayer:
    def __init__(self, spark: SparkSession, data_dir: str, broadcast_rows: int | None = enrichment.DEFAULT_BROADCAST_ROWS,
                 source_format: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.broadcast_rows = broadcast_rows
        self.source_format = source_format

    # raw tables -------------------------------------------------------
    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, ORDERS, self.source_format)

    @cached_property
    def raw_items(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, ORDER_ITEMS, self.source_format)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, CUSTOMERS, self.source_format)

    @cached_property
    def raw_returns(self) -> DataFrame:
        return read_source(self.spark, self.data_dir, RETURNS, self.source_format)

    @cached_property
    def raw_feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir)

    def raw(self, name: str) -> DataFrame:
        return {
            ORDERS.name: self.raw_orders,
            ORDER_ITEMS.name: self.raw_items,
            CUSTOMERS.name: self.raw_customers,
            RETURNS.name: self.raw_returns,
        }[name]

    # cleaned ----------------------------------------------------------
    @cached_property
    def clean_orders(self) -> DataFrame:
        good, _ = split_rejects(self.raw_orders, ORDERS)
        return cleaning.clean_orders(good)

    @cached_property
    def clean_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw_items)

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """Clean lines with an order id, dealt out for joins on it."""
        return cleaning.clean_lines_by_order(self.raw_items)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def clean_returns(self) -> DataFrame:
        return cleaning.clean_returns(self.raw_returns)

    def cleaned(self) -> dict[str, DataFrame]:
        return {
            ORDERS.name: self.clean_orders,
            ORDER_ITEMS.name: self.clean_items,
            CUSTOMERS.name: self.clean_customers,
            RETURNS.name: self.clean_returns,
        }

    # key columns: removing duplicates and normalising values never changes which keys exist
    @cached_property
    def item_order_ids(self) -> DataFrame:
        """Order ids that have a clean order line."""
        return self.raw_items.where(F.col(ORDER_ITEMS.key).isNotNull()).select("order_id")

    @cached_property
    def order_keys(self) -> DataFrame:
        """``order_id`` and ``customer_id`` of clean orders."""
        present = [F.col(c).isNotNull() for c in ORDERS.required_columns]
        return self.raw_orders.where(reduce(and_, present)).select("order_id", "customer_id")

    @cached_property
    def enriched_order_ids(self) -> DataFrame:
        """Order ids that have an enriched row."""
        known = self.order_keys.join(self.raw_customers.select("customer_id"), "customer_id", "left_semi")
        return known.select("order_id").join(self.item_order_ids, "order_id", "left_semi")

    # enriched ---------------------------------------------------------
    @cached_property
    def customer_row_bound(self) -> int:
        """Raw customer rows: an upper bound on clean customers, read from Parquet footers."""
        return self.raw_customers.count()

    def with_customers_for(self, orders: DataFrame) -> DataFrame:
        return enrichment.orders_with_customers(
            orders, self.clean_customers, self.broadcast_rows, self.customer_row_bound
        )

    @cached_property
    def orders_with_customers(self) -> DataFrame:
        return self.with_customers_for(self.clean_orders)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.enriched_orders(self.orders_with_customers, self.lines_by_order)

    def enriched_for(self, orders: DataFrame) -> DataFrame:
        """Enriched rows of the given clean orders alone; most lines of other orders drop out before any shuffle."""
        lines = key_marks.marked(self.raw_items, key_marks.mark_keys(orders, "order_id"), "order_id")
        return enrichment.enriched_orders(self.with_customers_for(orders), cleaning.clean_lines_by_order(lines))

    @cached_property
    def order_grain(self) -> DataFrame:
        return enrichment.order_grain_enriched(self.orders_with_customers, self.item_order_ids)

    @cached_property
    def orphans(self) -> DataFrame:
        """Orphaned clean lines. Copies are removed last, when only the orphans are left to be shuffled for it."""
        orphans = cleaning.clean_order_items(enrichment.orphaned_items(self.raw_items, self.order_keys))
        return orphans.select(*enrichment.ORPHAN_COLUMNS)

    # returns ----------------------------------------------------------
    @cached_property
    def flagged_returns(self) -> DataFrame:
        return returns.flag_refund_exceeds_order(returns.returns_with_orders(self.clean_returns, self.enriched))

    # feed -------------------------------------------------------------
    @cached_property
    def feed_latest(self) -> DataFrame:
        return feed.latest_versions(feed.versions(self.raw_feed))

    @cached_property
    def upserted_orders(self) -> DataFrame:
        """Clean orders with the landed versions merged in, dealt out by order id once for both steps."""
        return feed.upsert(cleaning.clean_orders(self.raw_orders.repartition("order_id")), self.feed_latest)
