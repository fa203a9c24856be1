"""Return analysis: returns joined to enriched rows, refund flags and totals.

A return refers to a whole order.  Joined to the line-grain enriched table it
repeats once per line of its order (line grain, the default); joined to the
order-grain table it counts once per order row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.money import EXACT, exact, exact_sum, net_amount, to_double

RETURN_COLUMNS = ["return_id", "order_id", "return_date", "reason", "refund_amount"]
JOINED_COLUMNS = [
    "order_id", "return_id", "return_date", "reason", "refund_amount",
    "customer_id", "country", "customer_tier", "category", "net_amount",
]
FLAGGED_COLUMNS = JOINED_COLUMNS + ["refund_exceeds_order"]

_TOTAL = "_refund_exact"


def returns_with_orders(returns: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per (clean return, enriched row) with equal ``order_id``."""
    lines = enriched.select("order_id", "customer_id", "country", "customer_tier", "category", "net_amount")
    return returns.join(lines, "order_id", "inner").select(*JOINED_COLUMNS)


def flag_refund_exceeds_order(joined: DataFrame) -> DataFrame:
    """``refund_exceeds_order`` = refund strictly above the net amount (NULL if either is NULL)."""
    return joined.withColumn("refund_exceeds_order", F.col("refund_amount") > F.col("net_amount"))


def return_stats(flagged: DataFrame) -> DataFrame:
    """Per (category, tier): flagged row count and mean of the flag as 0/1."""
    return flagged.groupBy("category", "customer_tier").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.avg(F.col("refund_exceeds_order").cast("int")).alias("pct_exceeds_order"),
    )


def return_analysis(returns: DataFrame, enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(return_stats, flagged rows)``."""
    flagged = flag_refund_exceeds_order(returns_with_orders(returns, enriched))
    return return_stats(flagged), flagged


def _refund_totals_exact(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(exact_sum("refund_amount").alias(_TOTAL))


def customer_refund_totals(rows: DataFrame) -> DataFrame:
    """Sum of ``refund_amount`` per customer (NULL when all refunds are NULL)."""
    return _refund_totals_exact(rows).select("customer_id", to_double(_TOTAL).alias("total_refund_amount"))


def top_refund_customers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest refund totals.

    NULL totals come last and equal totals are ordered by ``customer_id``,
    so the result is fixed.  Sort and limit are adjacent, which plans as a
    per-task top-k followed by a merge of ``k`` rows per task.
    """
    return (
        _refund_totals_exact(rows)
        .orderBy(F.col(_TOTAL).desc_nulls_last(), F.col("customer_id").asc_nulls_last())
        .limit(k)
        .select("customer_id", to_double(_TOTAL).alias("total_refund_amount"))
    )


def top_refunds_by_order(returns: DataFrame, order_grain: DataFrame, k: int = 10) -> DataFrame:
    """Top refund customers counting each return once per order row."""
    joined = returns.select("order_id", "refund_amount").join(
        order_grain.select("order_id", "customer_id"), "order_id", "inner"
    )
    return top_refund_customers(joined, k)


def return_rate(enriched: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of distinct (order, category, tier) triples that were returned.

    Groups without returns get 0.  The returned-order set is distinct order
    ids, joined (not collected) to the lines.  Triples are told apart by a sort
    within orders, which holds less in memory than hash tables of all triples.
    """
    returned = returns.where(F.col("order_id").isNotNull()).select("order_id").dropDuplicates().withColumn("_r", F.lit(1))
    lines = enriched.select("order_id", "category", "customer_tier").join(returned, "order_id", "left")
    in_order = Window.partitionBy("order_id", "category", "customer_tier").orderBy("order_id")
    triples = lines.withColumn("_line", F.row_number().over(in_order)).where(F.col("_line") == 1)
    return (
        triples.groupBy("category", "customer_tier")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("_r").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders").cast("double") / F.col("orders").cast("double"))
    )


#: Days after its order within which a return is expected.
RETURN_WINDOW_DAYS = 180


def returns_after_window(returns: DataFrame, orders: DataFrame, window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Per reason, how many returns came later than the window or before their order.

    The lag runs from the order's earliest readable date to the return's.  A
    return without a lag is counted nowhere, but its reason keeps its row.
    """
    first = orders.where("order_date is not null").groupBy("order_id").agg(F.min("order_date").alias("_ordered"))
    dated = returns.select("order_id", "reason", "return_date").join(first, "order_id", "left")
    lag = F.date_diff(F.col("return_date").try_cast("date"), F.col("_ordered").try_cast("date"))
    return dated.withColumn("_lag", lag).groupBy("reason").agg(
        F.count("_lag").alias("dated_returns"),
        F.count_if(F.col("_lag") > window_days).alias("late_returns"),
        F.count_if(F.col("_lag") < 0).alias("early_returns"),
        F.min("_lag").alias("shortest_lag"),
        F.max("_lag").alias("longest_lag"),
    )


def unmatched_returns(returns: DataFrame, enriched: DataFrame) -> DataFrame:
    """Clean returns whose ``order_id`` is NULL or has no enriched row."""
    return returns.join(enriched.select("order_id"), "order_id", "left_anti").select(*RETURN_COLUMNS)


def order_nets(clean_orders: DataFrame) -> DataFrame:
    """``order_id`` and ``_net``, the order's net amount as an exact decimal.

    Net amounts are rounded half away from zero to cents; of an order's differing
    rows the largest counts.  The arithmetic is in decimals; totals of 1e12 or
    more have no room for that and take the rounded double.
    """
    total, discount = F.col("total_amount"), F.col("discount_pct")
    kept = F.lit(100).cast("decimal(16,8)") - discount.try_cast("decimal(16,8)")
    in_decimals = F.round(total.try_cast("decimal(20,8)") * kept / F.lit(100), 2)
    net = F.coalesce(in_decimals.cast(EXACT), exact(F.round(net_amount(), 2)))
    return clean_orders.groupBy("order_id").agg(F.max(net).alias("_net"))


def order_refunds(clean_returns: DataFrame) -> DataFrame:
    """``order_id``, the number of its refunded ``returns`` and their exact sum ``_refund``.

    A return listed again with the same refund counts once.
    """
    return (
        clean_returns.where(F.col("refund_amount").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "return_id", "refund_amount")
        .dropDuplicates()
        .groupBy("order_id", "return_id")
        .agg(exact_sum("refund_amount").alias("_refund"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("returns"), F.sum("_refund").alias("_refund"))
    )


def over_refunded_orders(clean_returns: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Orders whose returns together refund more than the order's net amount."""
    return (
        order_refunds(clean_returns)
        .join(order_nets(clean_orders), "order_id")
        .where(F.col("_refund") > F.col("_net"))
        .select("order_id", "returns", to_double("_refund").alias("refund_total"), to_double("_net").alias("net_amount"))
    )
