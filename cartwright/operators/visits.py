"""Visits of users to the shop, from their single events.

A user's events are first reduced to half-hour slots.  Events of one slot always
belong to one visit, so windows over a user's time see slots, whose number grows
with time, and not events.  A user with a third of all events is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
_GAP = GAP_MINUTES * 60 * 1_000_000
_HOUR = 3_600 * 1_000_000
_DAY = 24 * _HOUR


def known_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, which is given in microseconds since 1970 as ``at``."""
    return events.where("user_id is not null and ts is not null").withColumn("at", F.unix_micros("ts"))


def _slot(at: Column, length: int) -> Column:
    return F.floor(at / F.lit(length)).cast("long")


def _time(micros: Column | str) -> Column:
    return F.timestamp_micros(micros)


def user_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: it lasts while each event comes at most 30 minutes after the one before.

    ``events`` counts distinct event ids and ``purchases`` those of purchases;
    repeated rows change nothing.
    """
    slotted = (
        known_events(events)
        .groupBy("user_id", _slot(F.col("at"), _GAP).alias("slot"), "event_id")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"),
        )
    )
    slots = slotted.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_time)
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > _GAP), F.col("first")))
    visits = starts.select("user_id", "slot", F.last("start", ignorenulls=True).over(in_time).alias("start"))
    return (
        slotted.join(visits, ["user_id", "slot"])
        .groupBy("user_id", "start", "event_id")
        .agg(F.max("last").alias("last"), F.max("bought").alias("bought"))
        .groupBy("user_id", "start")
        .agg(F.max("last").alias("last"), F.count("*").alias("events"), F.count_if("bought").alias("purchases"))
        .select("user_id", _time("start").alias("started_at"), _time("last").alias("ended_at"), "events", "purchases")
    )


def _carried(rows: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over all groups below the row's own."""
    totals = rows.groupBy(group).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("before"))
    return rows.join(before, group)


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Per hour the visits that start in it and the most that are open at one moment.

    A visit stays open for 30 minutes after its last event.  A sweep line adds 1
    where a visit starts and takes 1 off where it closes.  The changes are summed
    per instant; each hour is then swept by itself, from what the hours before it
    left open, so no task sees the whole time line.
    """
    start, close = F.unix_micros("started_at"), F.unix_micros("ended_at") + _GAP
    changes = visits.select(F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")),
                                              F.struct(close.alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    hour = _slot(F.col("at"), _HOUR).alias("hour")
    started = visits.groupBy(_slot(start, _HOUR).alias("hour")).agg(F.count("*").alias("started"))
    span = started.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last")).alias("hour"))
    # A change of 0 at its first moment makes each hour count what is open there.
    moments = changes.unionByName(hours.select((F.col("hour") * _HOUR).alias("at"), F.lit(0).alias("change")))
    instants = moments.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour)
    swept = Window.partitionBy("hour").orderBy("at")
    open_now = F.col("before") + F.sum("change").over(swept)
    peaks = _carried(instants, "hour", "at", "change").withColumn("open", open_now).groupBy("hour").agg(F.max("open").alias("peak"))
    return hours.join(peaks, "hour").join(started, "hour", "left").select(
        _time(F.col("hour") * _HOUR).alias("hour"), F.coalesce("started", F.lit(0)).alias("started"), "peak"
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """How many product views lead to a click and then to a purchase, each later than the step before, within a day.

    Events are sorted by user and day.  Clicks and purchases are also put into the
    day before, where views may wait for them.  Read backwards in time, each click
    knows the next purchase, and each view the next click with its purchase.
    """
    steps = ["view", "click", "purchase"]
    day = _slot(F.col("at"), _DAY)
    points = known_events(events).where(F.col("event_type").isin(steps)).select("user_id", "at", "event_type").distinct()
    days = F.when(F.col("event_type") == "view", F.array(day)).otherwise(F.array(day, day - 1))
    points = points.withColumn("day", F.explode(days))
    later = Window.partitionBy("user_id", "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    is_a = {step: F.col("event_type") == step for step in steps}
    bought = F.min(F.when(is_a["purchase"], F.col("at"))).over(later)
    clicked = F.min(F.when(is_a["click"], F.struct("at", "bought"))).over(later)
    journeys = points.withColumn("bought", bought).withColumn("click", clicked).where(is_a["view"])
    limit = F.col("at") + _DAY
    reached = [F.lit(True), F.col("click.at") <= limit, F.col("click.bought") <= limit]
    per_user = journeys.groupBy("user_id").agg(*[F.count_if(r).alias(s) for r, s in zip(reached, steps)])
    totals = per_user.agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in steps], *[F.count_if(F.col(s) > 0).alias(f"{s}_users") for s in steps]
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(s).alias("event_type"),
            F.col(s).alias("journeys"),
            F.col(f"{s}_users").alias("users"),
            F.try_divide(F.col(s), F.col("view")).alias("share"),
        )
        for i, s in enumerate(steps)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("row")).select("row.*")
