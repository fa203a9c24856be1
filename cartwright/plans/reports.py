"""Named reports over one input folder, each a function of ``(spark, data_dir)``.

``data_dir`` holds the source tables as ``<name>.parquet``.  Every function
returns a lazy DataFrame, except the sink reports, which write under a fresh
folder in the shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.dates import normalize_date, year_month
from cartwright.functions.money import net_amount as net_amount_of
from cartwright.operators import analytics, as_of, cleaning, customers, enrichment, feed, products, quality, returns
from cartwright.plans import batch_job, feed_jobs, order_table
from cartwright.plans.layer import CommerceLayer
from cartwright.sources import sinks
from cartwright.sources.loading import load_counts
from cartwright.sources.scratch import new_folder
from cartwright.tables import CLEAN_ORDER_COLUMNS, CUSTOMERS, ORDERS, RETURNS, SOURCE_TABLES
from cartwright.operators.enrichment import ORPHAN_COLUMNS

TOP_K = 10
PARTITION_YEAR, PARTITION_MONTH = 2023, 11


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# loading and rejects -------------------------------------------------------

def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and rejected row counts per source table."""
    return load_counts(spark, data_dir).select("table_name", "good_rows", "rejected_rows")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows rejected for a NULL first column, per source table."""
    return load_counts(spark, data_dir).select("table_name", "rows_read", "rejected_rows")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with a NULL order_id."""
    return CommerceLayer(spark, data_dir).raw_orders.where(F.col("order_id").isNull())


# cleaning -------------------------------------------------------------------

def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_exact(CommerceLayer(spark, data_dir).raw_orders)


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_keys(CommerceLayer(spark, data_dir).raw_orders, ORDERS.required_columns)


def flag_negative_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_negative_amount(CommerceLayer(spark, data_dir).raw_orders)


def _date_sources(layer: CommerceLayer) -> list[tuple[str, str, DataFrame]]:
    return [
        (ORDERS.name, "order_date", layer.raw_orders),
        (CUSTOMERS.name, "signup_date", layer.raw_customers),
        (RETURNS.name, "return_date", layer.raw_returns),
    ]


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of the source tables with its ISO date or NULL."""
    texts = _union(
        [df.select(F.col(col).alias("raw_date")) for _, col, df in _date_sources(CommerceLayer(spark, data_dir))]
    )
    return (
        texts.where(F.col("raw_date").isNotNull())
        .dropDuplicates()
        .withColumn("iso_date", normalize_date("raw_date"))
    )


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: non-NULL texts and how many of them normalise to NULL."""
    parts = [
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.count(F.col(col)).alias("non_null"),
            F.count_if(F.col(col).isNotNull() & normalize_date(col).isNull()).alias("unparsed"),
        )
        for table, col, df in _date_sources(CommerceLayer(spark, data_dir))
    ]
    return _union(parts)


def normalize_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = CommerceLayer(spark, data_dir).raw_customers.select(F.col("customer_tier").alias("raw_tier"))
    return tiers.where(F.col("raw_tier").isNotNull()).dropDuplicates().withColumn("customer_tier", F.lower("raw_tier"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).clean_orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).clean_items


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).clean_customers


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).clean_returns


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each table's cleaning rule."""
    cleaned = CommerceLayer(spark, data_dir).cleaned()
    return _union(
        [
            cleaned[s.name].agg(F.lit(s.name).alias("table_name"), F.count(F.lit(1)).alias("clean_rows"))
            for s in SOURCE_TABLES
        ]
    )


def repeated_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_keys(CommerceLayer(spark, data_dir).clean_orders, "order_id")


def repeated_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_keys(CommerceLayer(spark, data_dir).clean_customers, "customer_id", "customer_tier", "tiers")


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).clean_orders.select(
        "order_id", "total_amount", "discount_pct", net_amount_of().alias("net_amount")
    )


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    day = F.try_to_date(F.col("order_date"), "yyyy-MM-dd")
    return CommerceLayer(spark, data_dir).clean_orders.select(
        "order_id",
        "order_date",
        year_month("order_date").alias("year_month"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
    )


# enrichment -----------------------------------------------------------------

def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).orders_with_customers


def orphaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).orphans


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).enriched


def enrich_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment step's main output; its orphan side output is ``orphaned_items``."""
    layer = CommerceLayer(spark, data_dir)
    enriched, _orphans = enrichment.enrich(layer.cleaned(), layer.broadcast_rows, layer.customer_row_bound)
    return enriched


def order_grain_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).order_grain


def order_line_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return enrichment.order_line_balance(layer.raw_items, layer.order_keys, layer.raw_customers)


# analytics ------------------------------------------------------------------

def customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_lifetime_spend(CommerceLayer(spark, data_dir).enriched)


def customer_lifetime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return analytics.customer_lifetime_rank(layer.enriched, layer.customer_row_bound)


def top_spenders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_spenders_by_country(CommerceLayer(spark, data_dir).enriched, TOP_K)


def customer_rank_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return analytics.customer_lifetime_rank(layer.order_grain, layer.customer_row_bound)


def rolling_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    per_day = analytics.enriched_rows_per_day(layer.clean_orders, layer.clean_customers, layer.clean_items)
    return analytics.rolling_order_counts(layer.enriched, per_day=per_day)


def rolling_counts_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_order_counts(
        CommerceLayer(spark, data_dir).order_grain, keep=["order_id", "customer_id", "order_date"]
    )


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_category_revenue(CommerceLayer(spark, data_dir).enriched)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_revenue_share(CommerceLayer(spark, data_dir).enriched)


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_buyers_by_month(CommerceLayer(spark, data_dir).enriched)


def approx_net_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_net_amount_percentiles(CommerceLayer(spark, data_dir).enriched)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_retention(CommerceLayer(spark, data_dir).clean_orders)


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return products.product_net_revenue(layer.order_grain, layer.clean_items)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue by country, customer tier and category, with all subtotals."""
    layer = CommerceLayer(spark, data_dir)
    return products.revenue_subtotals(layer.order_grain, layer.clean_items)


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return products.frequent_product_pairs(layer.clean_items, layer.order_keys)


# returns --------------------------------------------------------------------

def returns_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.returns_with_orders(layer.clean_returns, layer.enriched)


def refund_exceeds_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).flagged_returns


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_stats(CommerceLayer(spark, data_dir).flagged_returns)


def return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics; the flagged rows are the step's second output."""
    layer = CommerceLayer(spark, data_dir)
    stats, _flagged = returns.return_analysis(layer.clean_returns, layer.enriched)
    return stats


def customer_refund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.customer_refund_totals(CommerceLayer(spark, data_dir).flagged_returns)


def top_refund_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_refund_customers(CommerceLayer(spark, data_dir).flagged_returns, TOP_K)


def top_refunds_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.top_refunds_by_order(layer.clean_returns, layer.order_grain, TOP_K)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.return_rate(layer.enriched, layer.clean_returns)


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.unmatched_returns(layer.clean_returns, layer.enriched_order_ids)


def returns_after_window(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.returns_after_window(layer.clean_returns, layer.clean_orders)


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    layer = CommerceLayer(spark, data_dir)
    return returns.over_refunded_orders(layer.clean_returns, layer.clean_orders)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer with orders, spend and refunds as a table; return it read back."""
    layer = CommerceLayer(spark, data_dir)
    path = f"{new_folder(spark, 'customer-profile')}/customer_profile"
    sinks.write_table(customers.customer_profile(layer.clean_customers, layer.clean_orders, layer.clean_returns), path)
    return spark.read.parquet(path)


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that a customer probably placed twice by mistake."""
    layer = CommerceLayer(spark, data_dir)
    return customers.suspected_double_orders(layer.clean_orders, layer.clean_items)


def customer_tier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.customer_conflicts(CommerceLayer(spark, data_dir).clean_customers)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned-line count and number of return-statistic groups."""
    layer = CommerceLayer(spark, data_dir)
    orphans = layer.orphans.agg(F.lit("orphaned_items").alias("metric"), F.count(F.lit(1)).alias("value"))
    stats = returns.return_stats(layer.flagged_returns).agg(
        F.lit("return_stat_rows").alias("metric"), F.count(F.lit(1)).alias("value")
    )
    return orphans.unionByName(stats)


# quality gates --------------------------------------------------------------

def quality_gate_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(CommerceLayer(spark, data_dir).enriched, [quality.customer_id_not_null(quality.FAIL)])


def quality_gate_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(CommerceLayer(spark, data_dir).enriched, [quality.net_amount_not_negative(quality.WARN)])


def quality_gate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate(CommerceLayer(spark, data_dir).enriched, [quality.net_amount_not_negative(quality.FAIL)])


# sinks ----------------------------------------------------------------------

def _written_enriched(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    layer = CommerceLayer(spark, data_dir)
    path = f"{new_folder(spark, 'enriched-dataset')}/{batch_job.ENRICHED_DIR}"
    sinks.write_partitioned(batch_job.with_calendar_partitions(layer.enriched), path)
    return path, layer.enriched


def parquet_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table by year and month; return the dataset read back."""
    path, enriched = _written_enriched(spark, data_dir)
    return sinks.read_partitioned(spark, path, enriched.schema)


def enriched_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month (November 2023) of the written enriched dataset."""
    path, enriched = _written_enriched(spark, data_dir)
    return sinks.read_partition(spark, path, enriched.schema, year=PARTITION_YEAR, month=PARTITION_MONTH)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    path, enriched = _written_enriched(spark, data_dir)
    return sinks.read_partitioned(spark, path, enriched.schema).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows")
    )


def csv_summary_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top refund customers as one headed CSV file; return it read back."""
    top = returns.top_refund_customers(CommerceLayer(spark, data_dir).flagged_returns, TOP_K)
    path = f"{new_folder(spark, 'refund-report')}/{batch_job.REFUND_DIR}"
    sinks.write_single_csv(top, path)
    return sinks.read_csv(spark, path, top.schema)


def orphan_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    orphans = CommerceLayer(spark, data_dir).orphans
    path = f"{new_folder(spark, 'orphans')}/orphaned_items"
    sinks.write_table(orphans, path)
    return sinks.read_table_at(spark, path, orphans.schema).select(*ORPHAN_COLUMNS)


def commerce_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh output folder; return its metrics."""
    metrics = batch_job.run_batch_job(spark, data_dir, new_folder(spark, "batch-job"))
    return batch_job.metrics_frame(spark, metrics)


# landed order feed ----------------------------------------------------------

def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.typed_scan(CommerceLayer(spark, data_dir).raw_feed)


def cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine(CommerceLayer(spark, data_dir).raw_feed)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.file_audit(CommerceLayer(spark, data_dir).raw_feed)


def feed_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return CommerceLayer(spark, data_dir).feed_latest.select(*CLEAN_ORDER_COLUMNS, "arrived_at")


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, how many days after the order its landed versions arrived."""
    return feed.arrival_lag(feed.versions(CommerceLayer(spark, data_dir).raw_feed))


def order_feed_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into fresh orders and quarantine tables; return the orders read back."""
    lines = CommerceLayer(spark, data_dir).raw_feed
    root = new_folder(spark, "feed-ingest")
    feed_jobs.ingest_feed(lines, f"{root}/orders", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/orders").select(*CLEAN_ORDER_COLUMNS)


def return_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean return with the state its order was in on that day."""
    layer = CommerceLayer(spark, data_dir)
    return as_of.return_order_states(layer.clean_returns, feed.versions(layer.raw_feed))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all landed orders as a table of its own; return it read back."""
    path = f"{new_folder(spark, 'order-history')}/order_history"
    feed_jobs.write_order_history(CommerceLayer(spark, data_dir).raw_feed, path)
    return spark.read.parquet(path)


def order_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders as a table, merge the feed into it in place, read it back."""
    layer = CommerceLayer(spark, data_dir)
    path = f"{new_folder(spark, 'orders-upsert')}/orders"
    order_table.create_orders(layer.clean_orders, path)
    feed_jobs.upsert_orders_into(path, layer.raw_feed)
    return order_table.read_orders(spark, path)


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what merging the feed inserts or changes as a table for other systems; return it read back."""
    layer = CommerceLayer(spark, data_dir)
    path = f"{new_folder(spark, 'order-changes')}/order_changes"
    sinks.write_table(feed.order_changes(layer.clean_orders, layer.feed_latest), path)
    return spark.read.parquet(path)


def enriched_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched dataset, upsert the feed, refresh touched months; read it back."""
    layer = CommerceLayer(spark, data_dir)
    path, enriched = _written_enriched(spark, data_dir)
    feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for, layer.feed_latest)
    return sinks.read_partitioned(spark, path, enriched.schema)

