"""Doubled orders and order changes on rows made up for the tests."""

from __future__ import annotations

from cartwright.operators import customers, feed
from cartwright.tables import CLEAN_ORDER_COLUMNS


def _orders(spark, rows):
    """Clean orders of (order, customer, date); status and amounts don't matter here."""
    return spark.createDataFrame(
        [(*r, "done", 1.0, 0.0, False) for r in rows],
        "order_id string, customer_id string, order_date string, status string, total_amount double, "
        "discount_pct double, is_negative_amount boolean",
    )


def test_doubled_orders(spark):
    orders = _orders(
        spark,
        [
            ("A", "C1", "2024-02-28"),
            ("B", "C1", "2024-02-29"),  # the same basket, split over other lines
            ("C", "C1", "2024-03-01"),  # one day after B, two after A
            ("D", "C1", "2024-02-29"),  # another quantity
            ("E", "C2", "2024-02-29"),  # another customer
            ("F", "C1", None),
            ("G", "C1", "2024-02-28"),  # an unknown quantity
            ("H", "C1", "2024-02-28"),  # no lines
            ("I", "C3", "2024-05-02"),
            ("I", "C3", "2024-06-02"),  # a second row of I brings it nearer to J
            ("J", "C3", "2024-06-02"),
            ("J", "C3", "2024-06-01"),
        ],
    )
    lines = [(o, p, q) for o in "ACEFGIJ" for p, q in (("P1", 2), ("P2", 1))]
    lines += [("B", "P1", 1), ("B", "P2", 1), ("B", "P1", 1), ("D", "P1", 3), ("D", "P2", 1), ("G", "P3", None)]
    items = spark.createDataFrame(lines, "order_id string, product_id string, quantity int")
    found = customers.suspected_double_orders(orders, items).collect()
    assert sorted(map(tuple, found)) == [("C1", "A", "B", 1), ("C1", "B", "C", 1), ("C3", "I", "J", 0)]


def test_order_changes_name_what_differs(spark):
    before = _orders(spark, [("A", "C1", "2024-01-01"), ("B", "C1", None), ("C", "C1", "2024-01-01"), ("C", "C2", "2024-01-01")])
    after = _orders(spark, [("A", "C1", "2024-01-01"), ("B", "C1", "2024-01-02"), ("C", "C1", "2024-01-01"), ("D", "C1", None)])
    found = {r["order_id"]: (r["change"], r["changed_columns"]) for r in feed.order_changes(before, after).collect()}
    everything = [c for c in CLEAN_ORDER_COLUMNS if c not in ("order_id", "is_negative_amount")]
    assert found == {"B": ("update", ["order_date"]), "C": ("update", ["customer_id"]), "D": ("insert", everything)}
    assert feed.order_changes(feed.upsert(before, after), after).isEmpty()
