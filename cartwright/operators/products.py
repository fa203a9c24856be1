"""Reports per product: revenue shared out over order lines, and products bought together."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.money import exact, exact_sum, to_double


def _shares(items: DataFrame, column: str) -> DataFrame:
    """The part of each order's net amount that falls to each value of ``column``, as ``_part``."""
    value = F.col("quantity") * F.col("unit_price")
    lines = items.groupBy("order_id", column).agg(
        F.coalesce(F.sum(F.when(value > 0, exact(value))), F.lit(0)).alias("_value"), F.count(F.lit(1)).alias("_lines")
    )
    order = Window.partitionBy("order_id")
    all_value, all_lines = F.sum("_value").over(order), F.sum("_lines").over(order)
    part = F.when(all_value > 0, to_double("_value") / to_double(all_value)).otherwise(F.col("_lines") / all_lines)
    return lines.withColumn("_part", part)


def product_net_revenue(order_grain: DataFrame, items: DataFrame) -> DataFrame:
    """Net revenue per product, each order's net amount shared out over its lines by line value.

    Lines without a value above zero get nothing, unless all lines of the order
    are such; then they share equally.  Lines are summed per order and product
    first, so an order with very many lines is one row per product when its
    total is taken.
    """
    nets = order_grain.groupBy("order_id").agg(exact_sum("net_amount").alias("_net"))
    return (
        _shares(items, "product_id")
        .join(nets, "order_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(to_double("_net") * F.col("_part")).alias("_revenue"))
        .select("product_id", "orders", to_double("_revenue").alias("net_revenue"))
    )


def frequent_product_pairs(items: DataFrame, order_ids: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, and their lift over chance.

    Only products that are themselves in that many orders can be in such a pair;
    the others leave before baskets are paired up.  Pairs are counted where they
    arise and only the counts are shuffled.
    """
    baskets = (
        items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .dropDuplicates()
        .join(order_ids.select("order_id"), "order_id", "left_semi")
    )
    all_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    popular = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = baskets.join(popular, "product_id")

    def side(name: str) -> DataFrame:
        return kept.select("order_id", F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))

    together = F.col("orders_together")
    return (
        side("a")
        .join(side("b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(together >= min_orders)
        .withColumn("lift", together.cast("double") * all_baskets / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    )


def revenue_subtotals(order_grain: DataFrame, items: DataFrame) -> DataFrame:
    """Net revenue and orders by country, customer tier and category, with every subtotal and the grand total.

    Revenue is shared out over lines as in :func:`product_net_revenue`.  One
    aggregate over rows per order and category gives all eight groupings;
    ``by_*`` tells a subtotal from a group of NULL values.

    Orders are counted by their first row in each group.  Those rows are found
    where an order's rows already lie together, so that order ids, eight for
    every row, need not be shuffled to count the distinct ones.
    """
    keys = ["country", "customer_tier", "category"]
    nets = order_grain.groupBy("order_id", "country", "customer_tier").agg(exact_sum("net_amount").alias("_net"))
    shares = _shares(items, "category").join(nets, "order_id").withColumn("_share", to_double("_net") * F.col("_part"))
    # Each set of keys starts one of the three rotations, whose windows share a sort.
    firsts = {frozenset(keys): F.lit(1)}
    for turn in range(len(keys)):
        turned = keys[turn:] + keys[:turn]
        for n in range(min(turn, 1), len(keys)):
            window = Window.partitionBy("order_id", *turned[:n]).orderBy(*turned[n:])
            name = "_first_" + "_".join(turned[:n])
            shares = shares.withColumn(name, (F.row_number().over(window) == 1).cast("int"))
            firsts[frozenset(turned[:n])] = F.col(name)
    by = [(F.grouping(k) == 0).alias(f"by_{name}") for k, name in zip(keys, ("country", "tier", "category"))]
    counts = {kept: F.sum(first).alias(f"_orders_{i}") for i, (kept, first) in enumerate(firsts.items())}
    totals = shares.cube(*keys).agg(*by, *counts.values(), exact_sum("_share").alias("_revenue"))
    orders = F.coalesce(*[
        F.when(reduce(and_, [F.col(b) == (k in kept) for k, b in zip(keys, ("by_country", "by_tier", "by_category"))]), F.col(f"_orders_{i}"))
        for i, kept in enumerate(firsts)
    ])
    revenue = to_double("_revenue").alias("net_revenue")
    return totals.select(*keys, "by_country", "by_tier", "by_category", orders.alias("orders"), revenue)
