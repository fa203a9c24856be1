"""Every report with a expected statement matches it on the small and odd table sets."""

from __future__ import annotations

import pytest

from cartwright.plans import event_reports, expected_event_sql, expected_sql, reports
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHECKED = [
    "load_tables", "reject_report", "rejected_rows", "dedup_exact", "require_keys",
    "flag_negative_amount", "normalize_dates", "unparsed_dates", "normalize_tier",
    "clean_orders", "clean_order_items", "clean_customers", "clean_returns", "clean_tables",
    "repeated_order_keys", "repeated_customer_keys", "net_amount", "calendar_keys",
    "orders_with_customers", "orphaned_items", "enriched_orders", "order_grain_enriched",
    "customer_lifetime_spend", "customer_lifetime_rank", "top_spenders_by_country",
    "customer_rank_by_order", "rolling_order_counts", "rolling_counts_by_order",
    "monthly_category_revenue", "category_revenue_share", "returns_with_orders",
    "refund_exceeds_order", "return_stats", "return_analysis", "customer_refund_totals",
    "top_refund_customers", "top_refunds_by_order", "return_rate", "unmatched_returns",
    "run_summary", "quality_gate_fail", "quality_gate_warn", "quality_gate_strict",
    "csv_typed_scan", "cast_quarantine", "feed_file_audit", "feed_latest_orders",
    "order_feed_batch_ingest", "order_feed_upsert", "parquet_partitioned_sink",
    "enriched_partition_read", "partition_row_counts", "csv_summary_sink", "orphan_sink",
    "commerce_batch_job", "enriched_partition_refresh", "enrich_tables", "feed_arrival_lag",
    "customer_tier_conflicts", "returns_after_window", "customer_retention", "product_net_revenue",
    "frequent_product_pairs", "order_line_balance", "over_refunded_orders", "order_version_history",
    "return_order_states", "revenue_subtotals", "customer_profile", "suspected_double_orders", "order_change_feed",
]
EVENT_REPORTS = ["user_sessions", "peak_concurrent_visits", "purchase_funnel"]

# Reports whose expected statement has another name.
SQL_NAME = {"enrich_tables": "ENRICHED_ORDERS_SQL"}


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def con(data_dir):
    c = duck(data_dir)
    yield c
    c.close()


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_expected_sql(spark, data_dir, con, name):
    df = getattr(reports, name)(spark, data_dir)
    sql = getattr(expected_sql, SQL_NAME.get(name, f"{name.upper()}_SQL"))
    columns = df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, columns), columns)


@pytest.mark.parametrize("name", EVENT_REPORTS)
def test_event_report_matches_expected_sql(spark, data_dir, con, name):
    df = getattr(event_reports, name)(spark, data_dir)
    sql = getattr(expected_event_sql, f"{name.upper()}_SQL")
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), df.columns)
