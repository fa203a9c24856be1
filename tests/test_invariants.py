"""Invariants over the small table set: counts add up, shares sum to 100, settings don't matter."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cartwright.plans import reports

SETTING_SENSITIVE = [
    "clean_orders", "enriched_orders", "customer_lifetime_rank", "rolling_order_counts",
    "category_revenue_share", "top_refund_customers", "cast_quarantine", "feed_latest_orders",
]


@contextmanager
def session_conf(spark, **values):
    keys = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _rows(df):
    """Rows in a zone-free form: timestamps as epoch microseconds."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_good_plus_rejected_is_input(spark, odd_dir):
    loaded = {r["table_name"]: r for r in reports.load_tables(spark, odd_dir).collect()}
    read = {r["table_name"]: r for r in reports.reject_report(spark, odd_dir).collect()}
    for name, r in loaded.items():
        assert r["good_rows"] + r["rejected_rows"] == read[name]["rows_read"]


def test_shares_sum_to_one_hundred(spark, odd_dir):
    sums = (
        reports.category_revenue_share(spark, odd_dir)
        .groupBy("year_month")
        .agg(F.sum("revenue_share_pct").alias("s"), F.count("revenue_share_pct").alias("n"))
        .where(F.col("n") > 0)
        .collect()
    )
    assert sums
    for r in sums:
        assert abs(r["s"] - 100.0) <= 0.005 * r["n"] + 1e-9, r


def test_orphans_enriched_and_neither_cover_clean_lines(spark, odd_dir):
    from cartwright.plans.layer import CommerceLayer

    layer = CommerceLayer(spark, odd_dir)
    with_customer = layer.orders_with_customers.select("order_id")
    kept = layer.clean_items.join(with_customer, "order_id", "left_semi")
    neither = (
        layer.clean_items.join(layer.clean_orders.select("order_id"), "order_id", "left_semi")
        .join(with_customer, "order_id", "left_anti")
    )
    assert kept.count() + layer.orphans.count() + neither.count() == layer.clean_items.count()
    assert neither.count() > 0


@pytest.mark.parametrize("name", SETTING_SENSITIVE)
def test_results_ignore_partitions_ansi_and_zone(spark, small_dir, name):
    base = _rows(getattr(reports, name)(spark, small_dir))
    with session_conf(
        spark,
        spark__sql__shuffle__partitions="3",
        spark__sql__ansi__enabled="false",
        spark__sql__session__timeZone="Pacific/Auckland",
    ):
        other = _rows(getattr(reports, name)(spark, small_dir))
    assert other == base
