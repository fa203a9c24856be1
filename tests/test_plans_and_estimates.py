"""Physical plan shapes, and the approximate reports against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartwright.sources import loading
from cartwright.plans import reports
from cartwright.plans.layer import CommerceLayer


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_customer_table_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(reports.orders_with_customers(spark, small_dir))


def test_customer_join_falls_back_to_shuffle_beyond_the_bound(spark, small_dir):
    layer = CommerceLayer(spark, small_dir, broadcast_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(layer.orders_with_customers)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_k_plans_without_a_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(reports.top_refund_customers(spark, small_dir))


def test_rank_filter_limits_each_country_early(spark, small_dir):
    assert "WindowGroupLimit" in _plan(reports.top_spenders_by_country(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    assert "ReadSchema: struct<customer_tier:string>" in _plan(reports.normalize_tier(spark, small_dir))
    assert "ReadSchema: struct<order_id:string>" in _plan(loading.count_rejects(spark, small_dir))
    assert "PushedFilters: [IsNull(order_id)]" in _plan(reports.rejected_rows(spark, small_dir))


def test_no_python_evaluation_in_reports(spark, small_dir):
    for name in ("enriched_orders", "rolling_order_counts", "category_revenue_share", "return_rate",
                 "cast_quarantine", "feed_latest_orders", "top_refunds_by_order"):
        plan = _plan(getattr(reports, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_subtotals_shuffle_no_order_ids_for_every_grouping(spark, small_dir):
    above_groupings = _plan(reports.revenue_subtotals(spark, small_dir)).split("Expand")[0]
    assert "Exchange" in above_groupings and "order_id" not in above_groupings


def test_return_rate_keeps_no_hash_table_of_all_orders(spark, small_dir):
    above_returns = _plan(reports.return_rate(spark, small_dir)).split("LeftOuter")[0]
    assert "Window" in above_returns and "HashAggregate(keys=[order_id" not in above_returns


def test_copies_are_removed_among_orphaned_lines_only(spark, small_dir):
    plan = _plan(CommerceLayer(spark, small_dir).orphans)
    assert "HashAggregate" in plan.split("LeftAnti")[0]


def test_lines_without_an_order_id_pass_by_the_join_with_orders(spark, small_dir):
    assert "Union" in _plan(reports.orphaned_items(spark, small_dir)).split("LeftAnti")[0]


def test_distinct_buyer_estimates_within_five_percent(spark, odd_dir):
    layer = CommerceLayer(spark, odd_dir)
    exact = {
        r["year_month"]: r["n"]
        for r in layer.enriched.groupBy(F.substring("order_date", 1, 7).alias("year_month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {r["year_month"]: r["buyers"] for r in reports.approx_distinct_buyers_by_month(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, month


def test_percentiles_are_group_values_within_rank_error(spark, odd_dir):
    layer = CommerceLayer(spark, odd_dir)
    values = {}
    for r in layer.enriched.where(F.col("net_amount").isNotNull()).select("category", "net_amount").collect():
        values.setdefault(r["category"], []).append(r["net_amount"])
    got = {r["category"]: r for r in reports.approx_net_amount_percentiles(spark, odd_dir).collect()}
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (cat, col)
