"""Streaming join of signups with the purchases that follow them.

Both sides are read in time order.  Watermarks tell Spark when a signup or a
purchase can't match any more, and its state store then forgets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.tables import EVENTS


def event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of events from Parquet files appearing under ``landing_dir``."""
    reader = spark.readStream.schema(EVENTS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _distinct(events: DataFrame, event_type: str, late_by: str) -> DataFrame:
    """Events of one type with a user and a time; rows equal in all columns count once."""
    known = events.where((F.col("event_type") == event_type) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.withWatermark("ts", late_by).dropDuplicates(EVENTS.columns)


def signup_purchases(events: DataFrame, within: str = "24 hours", late_by: str = "1 hour") -> DataFrame:
    """A row for each signup and purchase of the same user at most ``within`` later, both ends included.

    Works on a stream and on a table.  In a stream, events more than ``late_by``
    older than the newest one read before are left out.
    """
    signups = _distinct(events, "signup", late_by).select(
        "user_id", F.col("event_id").alias("signup_id"), F.col("ts").alias("signup_at")
    )
    purchases = _distinct(events, "purchase", late_by).select(
        F.col("user_id").alias("buyer"), F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_at"), "value"
    )
    in_time = F.expr(f"purchase_at >= signup_at AND purchase_at <= signup_at + INTERVAL {within}")
    return signups.join(purchases, (F.col("user_id") == F.col("buyer")) & in_time).drop("buyer")


def start_signup_purchases(
    events: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = False, **options: str
) -> StreamingQuery:
    """Append every match to the table at ``output_path``, once, also across restarts.

    Takes the options of :func:`signup_purchases`.
    """
    writer = (
        signup_purchases(events, **options)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
