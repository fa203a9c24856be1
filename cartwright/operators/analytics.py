"""Spend rankings, rolling order counts and monthly category revenue.

Every aggregate is a partial + final hash aggregate, so a hot customer or
category is combined map-side before any shuffle.  Windows run on already
aggregated rows (one per customer, or per customer and day) rather than on
raw lines, which keeps a customer with a third of all orders from landing in
one sorting task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.dates import iso_to_date, year_month
from cartwright.functions.money import EXACT, exact_sum, to_double

_SPEND = "_spend_exact"


def _lifetime_spend_exact(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country", "customer_id").agg(exact_sum("net_amount").alias(_SPEND))


def customer_lifetime_spend(rows: DataFrame) -> DataFrame:
    """Sum of ``net_amount`` per (country, customer_id)."""
    return _lifetime_spend_exact(rows).select(
        "country", "customer_id", to_double(_SPEND).alias("lifetime_net_spend")
    )


def split_dense_rank(df: DataFrame, group: str, value: str, out: str, splits: int = 64) -> DataFrame:
    """Add ``out``: dense rank of ``value`` within ``group``, largest first, NULL last.

    Exact, without sorting a whole group in one task.  Each group's values
    are cut into up to ``splits`` value ranges at approximate quantiles;
    distinct values are dense-ranked within (group, range), and each range's
    offset is the number of distinct values in the ranges above it.  Equal
    values always fall in the same range, so the quantile error only moves
    range edges, never ranks.  A group with a third of all rows is spread
    over ``splits`` tasks.
    """
    v = F.col(value)
    probs = [i / splits for i in range(1, splits)]
    bounds = (
        df.where(v.isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(v.cast("double"), probs, 1000).alias("_bounds"))
        .withColumnRenamed(group, "_g")
    )
    keyed = (
        df.where(v.isNotNull())
        .select(group, value)
        .dropDuplicates()
        .join(bounds, F.col(group).eqNullSafe(F.col("_g")), "inner")
        .withColumn("_range", F.size(F.filter("_bounds", lambda b: b > v.cast("double"))))
        .drop("_bounds", "_g")
    )
    local = keyed.withColumn(
        "_local", F.dense_rank().over(Window.partitionBy(group, "_range").orderBy(v.desc()))
    )
    per_range = keyed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        F.col(group).alias("_g"),
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_distinct"),
    )
    ranked = local.join(
        offsets, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")), "inner"
    ).select(
        F.col(group).alias("_g"), v.alias("_v"), (F.col("_offset") + F.col("_local")).alias("_rank")
    )
    after_all = offsets.select("_g", (F.col("_distinct") + F.lit(1)).alias("_null_rank")).dropDuplicates(["_g"])
    joined = df.join(ranked, F.col(group).eqNullSafe(F.col("_g")) & (v == F.col("_v")), "left").drop("_g", "_v")
    joined = joined.join(after_all, F.col(group).eqNullSafe(F.col("_g")), "left").drop("_g")
    return joined.withColumn(
        out, F.coalesce(F.col("_rank"), F.col("_null_rank"), F.lit(1)).cast("int")
    ).drop("_rank", "_null_rank")


# Largest group, in rows, that one task sorts for a ranking window.
MAX_SORTED_GROUP_ROWS = 2_000_000


def customer_lifetime_rank(
    rows: DataFrame, group_row_bound: int | None = None, max_group_rows: int = MAX_SORTED_GROUP_ROWS
) -> DataFrame:
    """Dense rank of lifetime spend within country, largest first, NULL last.

    ``rows`` is the line-grain enriched table or the order-grain table; the
    ranking runs on exact sums, one row per customer.  ``group_row_bound``
    is a proven upper bound on customers per country (the raw customer row
    count bounds it).  When it is at most ``max_group_rows`` a plain window
    sorts each country in one task; otherwise, or without a bound, the rank
    is split by value range (:func:`split_dense_rank`), so a country holding
    most customers is still ranked by many tasks.
    """
    spend = _lifetime_spend_exact(rows)
    if group_row_bound is not None and group_row_bound <= max_group_rows:
        w = Window.partitionBy("country").orderBy(F.col(_SPEND).desc_nulls_last())
        ranked = spend.withColumn("spend_rank", F.dense_rank().over(w))
    else:
        ranked = split_dense_rank(spend, "country", _SPEND, "spend_rank")
    return (
        ranked
        .select(
            "country",
            "customer_id",
            to_double(_SPEND).alias("lifetime_net_spend"),
            F.col("spend_rank").cast("int").alias("spend_rank"),
        )
    )


def top_spenders_by_country(rows: DataFrame, k: int = 10) -> DataFrame:
    """Rows of the ranking with ``spend_rank <= k`` (ties can exceed k rows).

    The rank filter sits directly on a plain window, which plans as a
    per-task group limit before the shuffle: each task keeps only its top
    ``k`` ranks per country, so a large country never reaches one task whole.
    """
    w = Window.partitionBy("country").orderBy(F.col(_SPEND).desc_nulls_last())
    return (
        _lifetime_spend_exact(rows)
        .withColumn("spend_rank", F.dense_rank().over(w))
        .where(F.col("spend_rank") <= F.lit(k))
        .select(
            "country",
            "customer_id",
            to_double(_SPEND).alias("lifetime_net_spend"),
            F.col("spend_rank").cast("int").alias("spend_rank"),
        )
    )


def enriched_rows_per_day(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Number of enriched rows per ``customer_id`` and ``order_date``, without building them.

    Lines are counted per order and customer rows per customer before they meet
    the orders, so only keys and counts are joined.
    """
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    copies = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    counted = orders.select("order_id", "customer_id", "order_date").join(lines, "order_id").join(copies, "customer_id")
    return counted.groupBy("customer_id", "order_date").agg(F.sum(F.col("_lines") * F.col("_copies")).alias("rows"))


def rolling_order_counts(
    rows: DataFrame, lookback_days: int = 7, keep: list[str] | None = None, per_day: DataFrame | None = None
) -> DataFrame:
    """Add ``rolling_7d_order_count``: the customer's rows dated within the lookback.

    The frame runs from ``lookback_days`` before the row's date through the
    date itself, both ends included; same-day rows count, and NULL-dated rows
    count only the customer's other NULL-dated rows.  Dates are calendar
    days, independent of time zone.

    Rows are first counted per (customer, day); the range window runs over
    those daily counts, and the result joins back on (customer, day), with
    NULL days matched null-safely.  ``per_day`` gives those counts (``rows`` per
    ``customer_id`` and ``order_date``) where they are cheaper to get than from
    ``rows`` itself.  ``keep`` selects output columns (default: all input columns).
    """
    keep = keep or rows.columns
    day = iso_to_date(F.col("order_date"))
    with_day = rows.withColumn("_day", F.unix_date(day))
    if per_day is None:
        per_day = rows.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("rows"))
    daily = per_day.groupBy("customer_id", F.unix_date(day).alias("_day")).agg(F.sum("rows").alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-lookback_days, 0)
    rolled = daily.select(
        F.col("customer_id").alias("_c"),
        F.col("_day").alias("_d"),
        F.sum("_n").over(w).alias("rolling_7d_order_count"),
    )
    joined = with_day.join(
        rolled,
        (with_day["customer_id"].eqNullSafe(rolled["_c"])) & (with_day["_day"].eqNullSafe(rolled["_d"])),
        "inner",
    )
    return joined.select(*[with_day[c] for c in keep], F.col("rolling_7d_order_count").cast("long"))


_REVENUE = "_revenue_exact"


def _monthly_category_exact(rows: DataFrame) -> DataFrame:
    return rows.groupBy(year_month("order_date").alias("year_month"), "category").agg(
        exact_sum("net_amount").alias(_REVENUE)
    )


def monthly_category_revenue(rows: DataFrame) -> DataFrame:
    """Sum of ``net_amount`` per (yyyy-MM month, category); NULL month and category are groups."""
    return _monthly_category_exact(rows).select(
        "year_month", "category", to_double(_REVENUE).alias("category_revenue")
    )


def category_revenue_share(rows: DataFrame) -> DataFrame:
    """Each category's percent of its month's revenue, rounded half up to 2 places.

    The month total is the exact sum of its non-NULL category sums; a NULL or
    zero total, or a NULL category sum, gives a NULL share.
    """
    w = Window.partitionBy("year_month")
    monthly = _monthly_category_exact(rows)
    total = F.sum(F.col(_REVENUE)).over(w)
    share = F.try_divide(to_double(_REVENUE), F.when(total != F.lit(0).cast(EXACT), to_double(total)))
    return monthly.select(
        "year_month",
        "category",
        to_double(_REVENUE).alias("category_revenue"),
        F.round(share * F.lit(100.0), 2).alias("revenue_share_pct"),
    )


def approx_distinct_buyers_by_month(rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``customer_id`` per order month.

    Sketches merge map-side, so repeated rows and lines of one buyer never
    add to the estimate and no buyer set is ever gathered in one place.
    """
    return rows.groupBy(year_month("order_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("long").alias("buyers")
    )


def approx_net_amount_percentiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-NULL ``net_amount`` per category.

    Each result is one of the group's values, with a rank error of at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("net_amount").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select(
            "category",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month, how many of its customers ordered again each number of months later.

    ``orders`` are the clean orders; undated ones are left out.  Orders shrink to
    one row per customer and month before the window looks for a customer's
    first month, so its partitions hold at most one row per calendar month.
    """
    day = F.col("order_date")
    month_number = F.substring(day, 1, 4).cast("int") * F.lit(12) + F.substring(day, 6, 2).cast("int")
    active = (
        orders.where(day.isNotNull())
        .select("customer_id", year_month("order_date").alias("_month"), month_number.alias("_number"))
        .dropDuplicates()
    )
    own, cohort = Window.partitionBy("customer_id"), Window.partitionBy("cohort_month")
    since = (F.col("_number") - F.min("_number").over(own)).alias("months_since")
    return (
        active.select(F.min("_month").over(own).alias("cohort_month"), since)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("cohort_size", F.max("customers").over(cohort))
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )
