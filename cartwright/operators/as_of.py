"""As-of joins: what was known about an order on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.feed import VERSION_ORDER

STATE_COLUMNS = ["status", "total_amount", "discount_pct", "arrived_at"]


def states_on(days: DataFrame, version_rows: DataFrame) -> DataFrame:
    """For each ``order_id`` and ``day`` (ISO text) the latest version landed by the end of that UTC day, as ``state``.

    Both sides are reduced to one row per order and day and merged in time
    order.  A window then carries the last state forward, so no two rows of an
    order are ever paired, and an order has at most two rows a day there,
    however often it lands or is asked for.
    """
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int")).cast("string")
    fields = VERSION_ORDER + [c for c in STATE_COLUMNS if c not in VERSION_ORDER]
    states = version_rows.groupBy("order_id", landed.alias("day")).agg(F.max(F.struct(*fields)).alias("state"))
    asked = days.select("order_id", "day").where("order_id is not null and day is not null").distinct()
    line = asked.withColumn("asked", F.lit(True)).unionByName(states, allowMissingColumns=True)
    # On the same day the state comes first: a whole day's landings count.
    in_time = Window.partitionBy("order_id").orderBy("day", F.col("asked").asc_nulls_first())
    carried = line.withColumn("state", F.last("state", ignorenulls=True).over(in_time))
    return carried.where("asked").select("order_id", "day", "state")


def return_order_states(returns: DataFrame, version_rows: DataFrame) -> DataFrame:
    """Every clean return with the state its order was in on the day of the return.

    The state is NULL for returns without a date or order, and for those of
    orders that had not landed by then; NULLs inside a state stay NULL.
    """
    days = returns.select("order_id", F.col("return_date").alias("day"))
    states = states_on(days, version_rows).withColumnRenamed("day", "return_date")
    joined = returns.join(states, ["order_id", "return_date"], "left")
    return joined.select(
        "return_id", "order_id", "return_date", "refund_amount", *[F.col(f"state.{c}").alias(c) for c in STATE_COLUMNS]
    )
