"""Joins that build the enriched order-line table.

* clean orders ⋈ clean customers on ``customer_id`` (inner): orders of unknown
  customers drop out; a customer with two clean rows doubles its orders.
* that ⋈ clean order lines on ``order_id`` (inner): one row per order line,
  with the order's whole ``net_amount`` on every line (line grain).
* lines ▷ clean orders (anti): orphaned lines, including lines with a NULL
  order id.  Lines of an order whose customer is unknown are in neither.

The customer side is broadcast only when a row-count check shows it is
small; otherwise both sides are shuffled on the key and adaptive execution
splits a hot customer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.money import exact_sum, net_amount, to_double

CUSTOMER_ATTRIBUTES = ["signup_date", "country", "customer_tier", "email"]
ITEM_ATTRIBUTES = ["item_id", "product_id", "quantity", "unit_price", "category"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct", "is_negative_amount"]
ORDERS_WITH_CUSTOMERS_COLUMNS = ORDER_COLUMNS + CUSTOMER_ATTRIBUTES
ENRICHED_COLUMNS = ORDERS_WITH_CUSTOMERS_COLUMNS + ITEM_ATTRIBUTES + ["net_amount"]
ORDER_GRAIN_COLUMNS = ORDERS_WITH_CUSTOMERS_COLUMNS + ["net_amount"]
ORPHAN_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "unit_price", "category"]

# Largest customer table, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int | None, row_bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``.

    ``row_bound`` is a known upper bound on the rows of ``df`` (for example
    the row count of the raw table it was cleaned from, which Parquet keeps
    in its footers); without one, at most ``max_rows + 1`` rows are counted.
    ``max_rows=None`` leaves the choice to the optimizer and adaptive
    execution.
    """
    if max_rows is None:
        return df
    rows = row_bound if row_bound is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def orders_with_customers(
    orders: DataFrame,
    customers: DataFrame,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    customer_row_bound: int | None = None,
) -> DataFrame:
    """Clean orders with their customer's attributes; unknown customers drop out."""
    dim = broadcast_if_small(customers.select("customer_id", *CUSTOMER_ATTRIBUTES), broadcast_rows, customer_row_bound)
    return orders.join(dim, "customer_id", "inner").select(*ORDERS_WITH_CUSTOMERS_COLUMNS)


def enriched_orders(with_customers: DataFrame, items: DataFrame) -> DataFrame:
    """Line-grain enriched rows: one per (order row, line) with equal ``order_id``."""
    return (
        with_customers.join(items.select("order_id", *ITEM_ATTRIBUTES), "order_id", "inner")
        .withColumn("net_amount", net_amount())
        .select(*ENRICHED_COLUMNS)
    )


def order_grain_enriched(with_customers: DataFrame, items: DataFrame) -> DataFrame:
    """Each order row that has at least one line, once, with its net amount."""
    return (
        with_customers.join(items.select("order_id"), "order_id", "left_semi")
        .withColumn("net_amount", net_amount())
        .select(*ORDER_GRAIN_COLUMNS)
    )


def orphaned_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose ``order_id`` is NULL or matches no clean order.

    Lines without an order id pass by the join, where they would all meet in one task.
    """
    unknown = items.where(F.col("order_id").isNotNull()).join(orders.select("order_id"), "order_id", "left_anti")
    return unknown.unionByName(items.where(F.col("order_id").isNull())).select(*ORPHAN_COLUMNS)


LINE_KIND = "line_kind"
ENRICHED, ORPHAN = "enriched", "orphan"


def classified_lines(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    customer_row_bound: int | None = None,
) -> DataFrame:
    """Enriched rows and orphaned lines from one join, told apart by ``line_kind``.

    Lines are left-joined to the clean orders, which carry their customer's
    attributes when the customer is known.  A line with no clean order is an
    orphan; a line of an order with a known customer gives one enriched row
    per (order row, customer row); lines of orders with an unknown customer
    are dropped.  This reads and shuffles the order lines once for both
    outputs.  Enriched rows carry ``net_amount``.
    """
    dim = broadcast_if_small(
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES, F.lit(True).alias("_customer_found")),
        broadcast_rows,
        customer_row_bound,
    )
    with_flags = orders.join(dim, "customer_id", "left").withColumn("_order_found", F.lit(True))
    joined = items.select("order_id", *ITEM_ATTRIBUTES).join(with_flags, "order_id", "left")
    kind = (
        F.when(F.col("_order_found").isNull(), F.lit(ORPHAN))
        .when(F.col("_customer_found"), F.lit(ENRICHED))
    )
    return (
        joined.withColumn(LINE_KIND, kind)
        .where(F.col(LINE_KIND).isNotNull())
        .withColumn("net_amount", F.when(F.col(LINE_KIND) == F.lit(ENRICHED), net_amount()))
        .select(*ENRICHED_COLUMNS, LINE_KIND)
    )


def lines_without_order(items: DataFrame) -> DataFrame:
    """Lines with a NULL order id as orphaned lines, to be added to :func:`classified_lines` of all others.

    In a join on the order id they would all meet in one task.
    """
    orphans = items.where(F.col("order_id").isNull()).select(*ORPHAN_COLUMNS)
    return orphans.withColumn(LINE_KIND, F.lit(ORPHAN))


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(enriched, orphaned)`` from :func:`classified_lines` rows."""
    enriched = lines.where(F.col(LINE_KIND) == F.lit(ENRICHED)).drop(LINE_KIND)
    orphans = lines.where(F.col(LINE_KIND) == F.lit(ORPHAN)).select(*ORPHAN_COLUMNS)
    return enriched, orphans


def enrich(
    cleaned: dict[str, DataFrame],
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    customer_row_bound: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(enriched, orphaned)`` from the cleaned table set, through one join.

    Both outputs read the same classified lines; when both are acted on,
    write the lines once (as the batch job does) so the join runs once.
    """
    lines = classified_lines(
        cleaned["shop_orders"], cleaned["customers"], cleaned["order_items"], broadcast_rows, customer_row_bound
    )
    return split_lines(lines)


def order_line_balance(items: DataFrame, order_keys: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Number and merchandise value of raw order lines by what becomes of them.

    ``items`` are the raw lines, ``order_keys`` the order and customer ids of
    clean orders.  A line without an item id is ``rejected``, a further copy of
    a line is a ``duplicate``, one without a clean order is ``orphaned``, one
    whose order has no known customer is of an ``unknown_customer``, and the
    rest is ``enriched``.  All five rows are returned, also for an empty table.
    """
    known = customer_ids.select("customer_id").dropDuplicates().withColumn("_known", F.lit(True))
    orders = order_keys.dropDuplicates().join(known, "customer_id", "left")
    orders = orders.groupBy("order_id").agg(F.coalesce(F.max("_known"), F.lit(False)).alias("_known"))
    lines = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_copies")).join(orders, "order_id", "left")
    fate = (
        F.when(F.col("item_id").isNull(), F.lit("rejected"))
        .when(F.col("_known").isNull(), F.lit("orphaned"))
        .when(F.col("_known"), F.lit("enriched"))
        .otherwise(F.lit("unknown_customer"))
    )
    value = F.col("quantity") * F.col("unit_price")
    first = F.when(F.col("item_id").isNull(), F.col("_copies")).otherwise(F.lit(1))
    lines = lines.select(fate.alias("_fate"), value.alias("_value"), first.alias("_first"), (F.col("_copies") - first).alias("_more"))

    def balance(name: str, rows: F.Column, count: str) -> F.Column:
        counted = F.when(rows & (F.col(count) > 0), F.col(count))
        total = F.coalesce(F.sum(counted), F.lit(0)).alias("lines")
        return F.struct(F.lit(name).alias("fate"), total, to_double(exact_sum(F.col("_value") * counted)).alias("line_value"))

    fates = ["rejected", "orphaned", "unknown_customer", "enriched"]
    balances = [balance(name, F.col("_fate") == name, "_first") for name in fates]
    return lines.agg(F.array(balance("duplicate", F.lit(True), "_more"), *balances).alias("_rows")).select(F.inline("_rows"))
