"""Reports per customer: a profile for marketing and support, and orders probably placed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.money import to_double
from cartwright.operators.returns import order_nets, order_refunds


def customer_profile(customers: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per customer with orders, spend, refunds and last purchase, from the clean tables.

    An order counts once, however many rows it has; one whose rows name two
    customers counts for both.  Where a customer's rows disagree on country or
    tier, the first value by code point is taken.
    """
    returned = returns.where(F.col("order_id").isNotNull()).select("order_id", F.lit(1).alias("_returned")).distinct()
    bought = (
        orders.groupBy("order_id", "customer_id")
        .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
        .join(order_nets(orders), "order_id")
        .join(returned, "order_id", "left")
        .join(order_refunds(returns).select("order_id", "_refund"), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("_first").alias("first_order"),
            F.max("_last").alias("last_order"),
            to_double(F.sum("_net")).alias("net_spend"),
            F.count("_returned").alias("returned_orders"),
            to_double(F.sum("_refund")).alias("refund_total"),
        )
    )
    known = customers.groupBy("customer_id").agg(
        F.min("country").alias("country"), F.min("customer_tier").alias("customer_tier")
    )
    return known.join(bought, "customer_id", "full").select(
        "customer_id",
        "country",
        "customer_tier",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "first_order",
        "last_order",
        "net_spend",
        F.coalesce("returned_orders", F.lit(0)).alias("returned_orders"),
        "refund_total",
    )


def _baskets(items: DataFrame) -> DataFrame:
    """``order_id`` and ``_basket``, equal for orders with the same total quantity of every product.

    The basket is the number of products and two sums of hashes with different
    seeds, so it is added up from parts: no task holds all lines of an order.
    Orders with an unknown product or quantity have none.
    """
    lines = items.where(F.col("order_id").isNotNull())
    unknown = F.count_if(F.col("product_id").isNull() | F.col("quantity").isNull())
    products = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("_quantity"), unknown.alias("_unknown"))
    sums = [F.sum(F.xxhash64(F.lit(seed), "product_id", "_quantity").cast("decimal(38,0)")) for seed in (1, 2)]
    baskets = products.groupBy("order_id").agg(
        F.sum("_unknown").alias("_unknown"), F.struct(F.count(F.lit(1)), *sums).alias("_basket")
    )
    return baskets.where(F.col("_unknown") == 0).select("order_id", "_basket")


def suspected_double_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a customer's orders with the same basket, dated at most one calendar day apart.

    Each order looks for partners on its own day and on the next, so the join
    is by equal keys and a customer with very many orders is spread by basket
    and day.
    """
    day = F.unix_date(F.col("order_date").cast("date"))
    placed = orders.select("order_id", "customer_id", day.alias("_day")).where("_day is not null").distinct()
    placed = placed.join(_baskets(items), "order_id")
    later = placed.withColumnRenamed("order_id", "_later")
    earlier = placed.withColumn("_apart", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_day", F.col("_day") + F.col("_apart")
    )
    return (
        earlier.join(later, ["customer_id", "_basket", "_day"])
        .where("order_id < _later or (_apart = 1 and order_id > _later)")
        .groupBy("customer_id", F.least("order_id", "_later").alias("order_a"), F.greatest("order_id", "_later").alias("order_b"))
        .agg(F.min("_apart").alias("days_apart"))
    )
