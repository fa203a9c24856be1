"""Daily sales that are booked once, when a day closes.

An order version is in time if it lands less than ``wait_days`` after its order
date.  A date closes when any file lands that many days after it: since files
are read in order of arrival, nothing can land in time for it any more.

Each micro-batch writes Parquet folders named for its number, and writes them
anew if it is repeated after a stop, so every line counts once:

* ``open`` holds versions that are in time, by order date;
* ``late`` holds versions that came too late or have no date, for correction;
* ``closed`` holds the totals of the dates that the batch closes; they never change;
* ``clock`` holds the last arrival day.

No state is kept in memory.  Folders of closed dates in ``open`` are not read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.dates import normalize_date
from cartwright.functions.money import exact_sum, net_amount, to_double
from cartwright.operators import feed

_OPEN = (
    "order_id string, arrived_at timestamp, line_number int, file_name string, total_amount double, "
    "discount_pct double, batch long, order_date string"
)


def _day(time: str) -> F.Column:
    """UTC day of a timestamp, as days since 1970."""
    return F.floor(F.unix_seconds(time) / F.lit(86400)).cast("int")


def close_totals(versions: DataFrame) -> DataFrame:
    """Orders and net total per ``order_date``, each order by its latest version of that date."""
    packed = F.max(F.struct("arrived_at", "line_number", "file_name", "total_amount", "discount_pct")).alias("v")
    latest = versions.groupBy("order_date", "order_id").agg(packed).select("order_date", "v.*")
    totals = latest.groupBy("order_date").agg(F.count("*").alias("orders"), exact_sum(net_amount()).alias("net"))
    return totals.select("order_date", "orders", to_double("net").alias("net_total"))


def start_daily_close(
    lines: DataFrame, sales_path: str, checkpoint_path: str, wait_days: int = 20, available_now: bool = False
) -> StreamingQuery:
    """Book landed lines into the folders under ``sales_path``; ``lines`` must come in order of arrival."""

    def book(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            order_day = F.unix_date(F.col("order_date").cast("date"))
            late = F.coalesce(_day("arrived_at") - order_day >= wait_days, F.lit(True))
            versions = feed.versions(batch).withColumn("order_date", normalize_date("order_date")).withColumn("late", late)

            def folder(name: str) -> str:
                return f"{sales_path}/{name}/batch={batch_id}"

            versions.where("late").drop("late").write.mode("overwrite").parquet(folder("late"))
            in_time = versions.where("not late").select(*[c.split()[0] for c in _OPEN.split(", ") if not c.startswith("batch")])
            # Rows of one date go to few files.
            in_time = in_time.hint("rebalance", "order_date")
            in_time.write.mode("overwrite").partitionBy("order_date").parquet(folder("open"))
            batch.agg(F.max(_day("arrived_at")).alias("day")).write.mode("overwrite").parquet(folder("clock"))

            clock = spark.read.parquet(f"{sales_path}/clock").where(F.col("batch") <= batch_id)
            days = clock.agg(F.max("day").alias("now"), F.max(F.when(F.col("batch") < batch_id, F.col("day"))).alias("before")).first()
            closes = F.col("order_date") <= _iso(days["now"], wait_days)
            if days["before"] is not None:
                closes &= F.col("order_date") > _iso(days["before"], wait_days)
            booked = spark.read.schema(_OPEN).parquet(f"{sales_path}/open").where(F.col("batch") <= batch_id)
            close_totals(booked.where(closes)).write.mode("overwrite").parquet(folder("closed"))
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(book).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _iso(day: int | None, wait_days: int) -> F.Column:
    """The last order date, as ISO text, that closes when a file lands on ``day``."""
    return F.date_from_unix_date(F.lit(day).cast("int") - wait_days).cast("string")


def read_daily_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    """Closed dates with their totals and the number of versions that came late; undated ones under NULL."""
    closed = spark.read.parquet(f"{sales_path}/closed").select("order_date", "orders", "net_total")
    late = spark.read.parquet(f"{sales_path}/late").groupBy("order_date").agg(F.count("*").alias("late_versions"))
    both = closed.unionByName(late, allowMissingColumns=True).groupBy("order_date")
    return both.agg(
        F.coalesce(F.max("orders"), F.lit(0)).alias("orders"),
        F.max("net_total").alias("net_total"),
        F.coalesce(F.max("late_versions"), F.lit(0)).alias("late_versions"),
    )
