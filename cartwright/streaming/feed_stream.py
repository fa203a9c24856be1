"""Streaming jobs over landed order files.

Input is a streaming DataFrame of landed lines with the ``order_feed``
schema (``file_name, arrived_at, line_number, line``), for example
:func:`landing_stream` over a folder where each landed file appears as a
Parquet file.  Every job keeps its progress in a checkpoint folder, so a
restart after a stop neither loses nor repeats a line, and no result depends
on where micro-batch boundaries fall.

* :func:`start_ingest` — quarantine table and deduplicated, cleaned orders
  table, both append-only file sinks (exactly once through the sink log).
* :func:`start_upsert` — merges the latest version of each landed order into
  an orders table (:mod:`cartwright.plans.order_table`).
* :func:`start_order_state` — keeps the latest version of every landed order
  and, from it, monthly order totals and per-customer rolling order counts.

The latest version of each order is kept by Spark's state store as a
streaming ``max`` over (arrived_at, line_number, file_name, fields), so a
line that lands late with an older ``arrived_at`` never wins and a retried
file changes nothing.  For very many orders, configure the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from cartwright.functions.dates import normalize_date, year_month
from cartwright.functions.money import EXACT, exact, net_amount
from cartwright.operators import feed
from cartwright.operators.analytics import rolling_order_counts
from cartwright.operators.cleaning import flag_negative_amount, require_keys
from cartwright.plans import order_table
from cartwright.sources.scratch import path_exists
from cartwright.tables import CLEAN_ORDER_COLUMNS, ORDER_FEED, ORDERS, VERSIONED_ORDER_SCHEMA

LOOKBACK_DAYS = 7


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines from Parquet files appearing under ``landing_dir``."""
    reader = spark.readStream.schema(ORDER_FEED.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


# ingest ---------------------------------------------------------------------

def start_ingest(
    lines: DataFrame,
    orders_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the quarantine and orders streams; returns both queries."""
    quarantined = (
        feed.quarantine(lines)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .outputMode("append")
    )
    fields = feed.ORDER_FIELDS
    unique = feed.accepted(lines).select(*fields).dropDuplicates(fields)
    cleaned = flag_negative_amount(
        require_keys(unique.withColumn("order_date", normalize_date("order_date")), ORDERS.required_columns)
    ).select(*CLEAN_ORDER_COLUMNS)
    orders = (
        cleaned.writeStream.format("parquet")
        .option("path", orders_path)
        .option("checkpointLocation", f"{checkpoint_path}/orders")
        .outputMode("append")
    )
    return [_start(quarantined, available_now), _start(orders, available_now)]


# latest versions --------------------------------------------------------------

def _latest_stream(lines: DataFrame) -> DataFrame:
    """Running latest version per order id (emit updated orders each batch)."""
    return feed.latest_versions(feed.versions(lines))


# upsert -----------------------------------------------------------------------

def start_upsert(
    lines: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Merge each micro-batch's changed orders into the orders table at ``target_path``.

    Every target row of a changed order id is replaced by its latest version
    unless the table already holds a later one; new order ids are inserted;
    other rows stay.  A micro-batch repeated after a stop changes nothing.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        order_table.append_versions(batch, target_path)

    writer = (
        _latest_stream(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(merge_batch)
    )
    return _start(writer, available_now)


# order state: monthly totals and rolling counts ----------------------------------

VERSIONS, MONTHS, COUNTS = "versions", "months", "counts"

MONTH_CHANGES = StructType(
    [
        StructField("year_month", StringType(), True),
        StructField("orders", LongType(), True),
        StructField("net_sum", DecimalType(38, 10), True),
        StructField("net_count", LongType(), True),
    ]
)
CUSTOMER_ORDERS = ["order_id", "customer_id", "order_date"]
ROLLING = StructType(
    [StructField(c, StringType(), True) for c in CUSTOMER_ORDERS]
    + [StructField("rolling_7d_order_count", LongType(), True)]
)
_SCHEMAS = {VERSIONS: VERSIONED_ORDER_SCHEMA, MONTHS: MONTH_CHANGES, COUNTS: ROLLING}


def _month_changes(rows: DataFrame, sign: int) -> DataFrame:
    """Each order's contribution to its month, with ``sign`` +1 (add) or -1 (retract)."""
    net = exact(net_amount())
    return rows.select(
        year_month("order_date").alias("year_month"),
        F.lit(sign).cast("long").alias("orders"),
        (net * F.lit(sign)).cast(EXACT).alias("net_sum"),
        F.when(net.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("net_count"),
    )


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("year_month").agg(
        F.sum("orders").alias("orders"), F.sum("net_sum").cast(EXACT).alias("net_sum"), F.sum("net_count").alias("net_count")
    )


def _newest_counts(counts: DataFrame) -> DataFrame:
    """Each order's count from the last micro-batch that counted it."""
    newest = F.max_by(F.struct("customer_id", "order_date", "rolling_7d_order_count"), "batch").alias("v")
    return counts.groupBy("order_id").agg(newest).select("order_id", "v.*")


def _batches(spark: SparkSession, state_path: str, table: str) -> DataFrame:
    """Rows of one state table with the ``batch`` that wrote them; none before the first batch."""
    schema = StructType([*_SCHEMAS[table].fields, StructField("batch", LongType(), True)])
    path = f"{state_path}/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def start_order_state(
    lines: DataFrame,
    state_path: str,
    checkpoint_path: str,
    lookback_days: int = LOOKBACK_DAYS,
    monthly: bool = True,
    rolling: bool = True,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep order versions, monthly totals and rolling counts under ``state_path``.

    ``monthly`` and ``rolling`` choose which derived tables are maintained;
    the versions always are.  Each micro-batch writes one Parquet folder per
    table, named for its number:

    * ``versions``: the new latest version of every order that changed;
    * ``months``: what these changes add to and take from each month, as exact
      decimals, so a month's total is the sum over all batches;
    * ``counts``: the rolling counts of all orders of the customers concerned.

    A batch repeated after a stop reads only earlier batches and writes its own
    folders anew, so every line counts once.  For the same reason the state
    belongs to its checkpoint: a new checkpoint over kept state is refused.
    :func:`rewrite_order_state` merges old batches.
    """
    if not path_exists(lines.sparkSession, f"{checkpoint_path}/metadata") and path_exists(
        lines.sparkSession, f"{state_path}/{VERSIONS}"
    ):
        raise ValueError(f"{state_path} holds the state of another checkpoint than {checkpoint_path}")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(rows: DataFrame, table: str) -> None:
            rows.select(*_SCHEMAS[table].fieldNames()).hint("rebalance").write.mode("overwrite").parquet(
                f"{state_path}/{table}/batch={batch_id}"
            )

        write(batch, VERSIONS)
        versions = _batches(spark, state_path, VERSIONS).where(F.col("batch") <= batch_id)
        new = versions.where(F.col("batch") == batch_id)
        changed = versions.join(new.select("order_id"), "order_id", "left_semi")
        if monthly:
            before = feed.latest_versions(changed.where(F.col("batch") < batch_id))
            write(_summed(_month_changes(before, -1).unionByName(_month_changes(new, 1))), MONTHS)
        if rolling:
            # Customers that have or ever had a changed order, and all orders that were ever theirs.
            customers = changed.select("customer_id").distinct()
            theirs = versions.join(customers, "customer_id", "left_semi").select("order_id").distinct()
            orders = feed.latest_versions(versions.join(theirs, "order_id", "left_semi"))
            orders = orders.join(customers, "customer_id", "left_semi").select(*CUSTOMER_ORDERS)
            write(rolling_order_counts(orders, lookback_days, keep=CUSTOMER_ORDERS), COUNTS)

    writer = (
        _latest_stream(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply_batch)
    )
    return _start(writer, available_now)


def rewrite_order_state(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the state of a stopped stream to ``new_path``, with all batches but the last merged into one.

    The stream then goes on there with its old checkpoint.  The last batch stays
    apart, because a restart may repeat it.
    """
    last = _batches(spark, state_path, VERSIONS).agg(F.max("batch")).first()[0]
    merged = {VERSIONS: feed.latest_versions, MONTHS: _summed, COUNTS: _newest_counts}
    for table, merge in merged.items():
        rows = _batches(spark, state_path, table)
        old = merge(rows.where(F.col("batch") < last)).withColumn("batch", F.lit(-1).cast("long"))
        both = old.select(*rows.columns).unionByName(rows.where(F.col("batch") == last))
        both.hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{new_path}/{table}")


def read_monthly_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """Monthly order count and net total (NULL when every net is NULL) of the latest versions."""
    totals = _summed(_batches(spark, state_path, MONTHS)).where(F.col("orders") != F.lit(0))
    return totals.select(
        "year_month",
        "orders",
        F.when(F.col("net_count") > F.lit(0), F.col("net_sum").cast("double")).alias("net_total"),
    )


def read_rolling_counts(spark: SparkSession, state_path: str) -> DataFrame:
    return _newest_counts(_batches(spark, state_path, COUNTS)).select(*ROLLING.fieldNames())


def read_latest(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest version of every landed order."""
    return feed.latest_versions(_batches(spark, state_path, VERSIONS)).select(*CLEAN_ORDER_COLUMNS)
