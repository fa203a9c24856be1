"""Streaming jobs equal their batch counterparts across a stop and restart.

The landing files are made up for the test.  Part of them land, the stream
runs and stops; the rest land (a retried file and a late line with an older
arrival time among them) and the stream restarts from its checkpoint.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cartwright.functions.money import exact_sum, net_amount
from cartwright.operators import analytics, feed
from cartwright.plans import order_table
from cartwright.streaming import feed_stream
from cartwright.tables import CLEAN_ORDER_COLUMNS, ORDER_FEED, ORDERS
from tests.fixtures import feed_rows

FIRST = {
    "landing/orders/2024-01-01/orders-1.csv": [
        "K1,C1,2024-01-01,pending,100.00,10",
        "K2,C1,03/01/2024,pending,50,0",
        "K2,C1,03/01/2024,pending,50,0",
        "K3,C2,2024-01-02,pending,,0",
        "bad,line",
    ],
    "landing/orders/2024-01-02/orders-2.csv": [
        "K1,C1,2024-01-01,shipped,100.00,10",
        "K4,C2,2024-01-09,pending,oops,0",
        "K5,C2,2024-02-01,pending,-20,0",
    ],
}
SECOND = {
    "landing/orders/2024-01-01/orders-1-retry.csv": FIRST["landing/orders/2024-01-01/orders-1.csv"],
    "landing/orders/2024-01-03/orders-3.csv": [
        "K2,C1,2024-02-05,delivered,50,0",
        "K6,C2,2024-01-08,pending,10,50",
    ],
    "landing/orders/2023-12-31/orders-0.csv": ["K1,C1,2024-01-01,cancelled,1,0"],
}
ARRIVALS = {
    "landing/orders/2024-01-01/orders-1.csv": "2024-01-01T10:00:00",
    "landing/orders/2024-01-02/orders-2.csv": "2024-01-02T10:00:00",
    "landing/orders/2024-01-01/orders-1-retry.csv": "2024-01-01T11:30:00",
    "landing/orders/2024-01-03/orders-3.csv": "2024-01-03T10:00:00",
    "landing/orders/2023-12-31/orders-0.csv": "2023-12-31T10:00:00",
}

TARGET_ROWS = [
    ("K1", "C1", "2024-01-01", "pending", 90.0, 0.0, False),
    ("K1", "C1", "01/01/2024", "pending", 90.0, 0.0, False),
    ("K9", "C3", "2023-12-01", "delivered", 5.0, 0.0, False),
]


def _land(spark, landing, files):
    for name, lines in files.items():
        rows = feed_rows({name: ARRIVALS[name]}, {name: lines})
        spark.createDataFrame(rows, ORDER_FEED.schema).coalesce(1).write.mode("append").parquet(landing)


def _all_lines(spark):
    rows = feed_rows(ARRIVALS, {**FIRST, **SECOND})
    return spark.createDataFrame(rows, ORDER_FEED.schema)


def _run_twice(spark, start):
    """Land the first files, run to completion, land the rest, restart."""
    root = tempfile.mkdtemp(prefix="cartwright-stream-")
    landing = f"{root}/landing"
    _land(spark, landing, FIRST)
    for q in start(feed_stream.landing_stream(spark, landing, 1), root):
        q.awaitTermination(300)
        assert q.exception() is None
    _land(spark, landing, SECOND)
    for q in start(feed_stream.landing_stream(spark, landing, 1), root):
        q.awaitTermination(300)
        assert q.exception() is None
    return root


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_stream_ingest_equals_batch_ingest(spark):
    root = _run_twice(
        spark,
        lambda lines, root: feed_stream.start_ingest(
            lines, f"{root}/orders", f"{root}/quarantine", f"{root}/checkpoints", available_now=True
        ),
    )
    lines = _all_lines(spark)
    assert _rows(spark.read.parquet(f"{root}/orders"), CLEAN_ORDER_COLUMNS) == _rows(
        feed.ingest_clean(feed.accepted(lines)), CLEAN_ORDER_COLUMNS
    )
    cols = ["file_name", "line_number", "line", "field_count"]
    assert _rows(spark.read.parquet(f"{root}/quarantine"), cols) == _rows(feed.quarantine(lines), cols)


def test_stream_upsert_equals_batch_upsert(spark):
    target = spark.createDataFrame(TARGET_ROWS, CLEAN_ORDER_COLUMNS)
    holder = {}

    def start(lines, root):
        if "init" not in holder:
            order_table.create_orders(target, f"{root}/orders")
            holder["init"] = True
        return [feed_stream.start_upsert(lines, f"{root}/orders", f"{root}/checkpoint", available_now=True)]

    root = _run_twice(spark, start)
    expected = feed.upsert(target, feed.latest_versions(feed.versions(_all_lines(spark))))
    got = order_table.read_orders(spark, f"{root}/orders")
    assert _rows(got, CLEAN_ORDER_COLUMNS) == _rows(expected, CLEAN_ORDER_COLUMNS)
    k1 = got.where(F.col("order_id") == "K1").collect()
    assert [r["status"] for r in k1] == ["shipped"]


@pytest.fixture(scope="module", params=["kept", "merged"])
def order_state(spark, request):
    """Folder of the state after both runs; ``merged`` rewrites it between them."""
    place = []

    def start(lines, root):
        if place and request.param == "merged":
            feed_stream.rewrite_order_state(spark, place[-1], f"{root}/state-2")
            place.append(f"{root}/state-2")
        place.append(place[-1] if place else f"{root}/state")
        return [feed_stream.start_order_state(lines, place[-1], f"{root}/checkpoint", available_now=True)]

    _run_twice(spark, start)
    return place[-1]


def test_state_refuses_another_checkpoint(spark, order_state):
    lines = feed_stream.landing_stream(spark, tempfile.mkdtemp(prefix="cartwright-landing-"))
    with pytest.raises(ValueError, match="another checkpoint"):
        feed_stream.start_order_state(lines, order_state, tempfile.mkdtemp(prefix="cartwright-checkpoint-"))


def test_stream_monthly_totals_equal_batch(spark, order_state):
    latest = feed.latest_versions(feed.versions(_all_lines(spark)))
    expected = latest.groupBy(F.substring("order_date", 1, 7).alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(net_amount()).cast("double").alias("net_total")
    )
    cols = ["year_month", "orders", "net_total"]
    assert _rows(feed_stream.read_monthly_totals(spark, order_state), cols) == _rows(expected, cols)


def test_stream_rolling_counts_equal_batch(spark, order_state):
    latest = feed.latest_versions(feed.versions(_all_lines(spark)))
    cols = ["order_id", "customer_id", "order_date", "rolling_7d_order_count"]
    expected = analytics.rolling_order_counts(latest, keep=cols[:3])
    assert _rows(feed_stream.read_rolling_counts(spark, order_state), cols) == _rows(expected, cols)


def test_schema_of_clean_orders_is_declared():
    assert CLEAN_ORDER_COLUMNS[: len(ORDERS.columns)] == ORDERS.columns
