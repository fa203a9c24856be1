"""Each cleaning, join, window and return rule on the hand-sized fixture."""

from __future__ import annotations

import tempfile

import pytest

from cartwright.operators import enrichment, feed, products, returns
from cartwright.plans import reports
from cartwright.plans.layer import CommerceLayer
from cartwright.tables import ORDER_FEED, ORDER_ITEMS, RETURNS
from tests.fixtures import feed_rows, write_tables


@pytest.fixture(scope="module")
def tiny(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="cartwright-fixture-"))


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_rejects_only_null_first_column(spark, tiny):
    rows = reports.rejected_rows(spark, tiny).collect()
    assert len(rows) == 1 and rows[0]["customer_id"] == "C1"
    counts = {r["table_name"]: (r["good_rows"], r["rejected_rows"]) for r in reports.load_tables(spark, tiny).collect()}
    assert counts["shop_orders"] == (9, 1)
    assert counts["order_items"] == (9, 0)


def test_clean_orders(spark, tiny):
    rows = reports.clean_orders(spark, tiny).collect()
    assert sorted(r["order_id"] for r in rows) == ["O1", "O2", "O3", "O4", "O6", "O7", "O8"]
    got = {r["order_id"]: r for r in rows}
    assert got["O2"]["order_date"] == "2023-01-08"
    assert got["O4"]["order_date"] is None and got["O4"]["is_negative_amount"] is None
    assert got["O3"]["is_negative_amount"] is True


def test_orphans_and_enriched_do_not_partition_lines(spark, tiny):
    orphans = sorted(r["item_id"] for r in reports.orphaned_items(spark, tiny).collect())
    assert orphans == ["I6", "I9"]
    enriched = by(reports.enriched_orders(spark, tiny), "item_id", "net_amount")
    assert enriched == {"I1": 90.0, "I2": 90.0, "I3": 200.0, "I4": -50.0, "I5": None, "I8": 330.0}


def test_lifetime_rank_line_and_order_grain(spark, tiny):
    line = by(reports.customer_lifetime_rank(spark, tiny), "customer_id", "lifetime_net_spend", "spend_rank")
    assert line == {"C1": (330.0, 1), "C3": (330.0, 1), "C2": (None, 2)}
    order = by(reports.customer_rank_by_order(spark, tiny), "customer_id", "lifetime_net_spend", "spend_rank")
    assert order == {"C3": (330.0, 1), "C1": (240.0, 2), "C2": (None, 3)}


def test_rolling_counts_line_and_order_grain(spark, tiny):
    line = by(reports.rolling_order_counts(spark, tiny), "item_id", "rolling_7d_order_count")
    assert line == {"I1": 2, "I2": 2, "I3": 3, "I4": 2, "I5": 1, "I8": 1}
    order = by(reports.rolling_counts_by_order(spark, tiny), "order_id", "rolling_7d_order_count")
    assert order == {"O1": 1, "O2": 2, "O3": 2, "O4": 1, "O7": 1}


def test_revenue_share(spark, tiny):
    got = {(r["year_month"], r["category"]): r["revenue_share_pct"] for r in reports.category_revenue_share(spark, tiny).collect()}
    assert got == {
        ("2023-01", "books"): 87.88,
        ("2023-01", "toys"): 12.12,
        ("2023-02", "toys"): 100.0,
        (None, "books"): None,
    }


def test_returns_flags_stats_and_rates(spark, tiny):
    flagged = [(r["return_id"], r["refund_exceeds_order"]) for r in reports.refund_exceeds_order(spark, tiny).collect()]
    assert sorted(flagged, key=str) == sorted([("R1", True), ("R1", True), ("R2", None), ("R3", False)], key=str)
    stats = {(r["category"], r["customer_tier"]): (r["return_count"], r["pct_exceeds_order"]) for r in reports.return_stats(spark, tiny).collect()}
    assert stats == {("books", "gold"): (2, 1.0), ("toys", "gold"): (2, 0.5)}
    rates = {(r["category"], r["customer_tier"]): r["return_rate"] for r in reports.return_rate(spark, tiny).collect()}
    assert rates[("books", "gold")] == 1.0
    assert rates[("toys", "gold")] == pytest.approx(2 / 3)
    assert rates[("books", "silver")] == 0.0
    unmatched = sorted(r["return_id"] for r in reports.unmatched_returns(spark, tiny).collect())
    assert unmatched == ["R4"]


def test_top_refunds_break_ties_by_customer(spark, tiny):
    line = [(r["customer_id"], r["total_refund_amount"]) for r in reports.top_refund_customers(spark, tiny).collect()]
    assert line == [("C1", 190.0), ("C3", 190.0)]
    order = [(r["customer_id"], r["total_refund_amount"]) for r in reports.top_refunds_by_order(spark, tiny).collect()]
    assert order == [("C3", 190.0), ("C1", 95.0)]


def test_quality_gates(spark, tiny):
    fail = reports.quality_gate_fail(spark, tiny).first()
    assert (fail["violations"], fail["passed"]) == (0, True)
    warn = reports.quality_gate_warn(spark, tiny).first()
    assert (warn["severity"], warn["violations"], warn["passed"]) == ("warn", 1, False)
    strict = reports.quality_gate_strict(spark, tiny).first()
    assert (strict["severity"], strict["violations"]) == ("fail", 1)


def test_partitioned_sink_layout(spark, tiny):
    counts = {(r["year"], r["month"]): r["rows"] for r in reports.partition_row_counts(spark, tiny).collect()}
    assert counts == {(2023, 1): 4, (2023, 2): 1, (None, None): 1}


def test_split_ranking_path_gives_the_same_ranks(spark, tiny):
    from cartwright.operators import analytics
    from cartwright.plans.layer import CommerceLayer

    layer = CommerceLayer(spark, tiny)
    plain = analytics.customer_lifetime_rank(layer.enriched, group_row_bound=3)
    split = analytics.customer_lifetime_rank(layer.enriched, group_row_bound=None)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_line_balance_names_every_fate(spark, tiny):
    got = by(reports.order_line_balance(spark, tiny), "fate", "lines", "line_value")
    assert got == {
        "rejected": (0, None), "duplicate": (0, None), "orphaned": (2, 70.0), "unknown_customer": (1, 40.0), "enriched": (6, 700.0),
    }


def test_line_balance_counts_copies_and_missing_ids(spark):
    # Made-up lines: two copies of one line, and two equal ones without an item id.
    line, nameless = ("I1", "O1", "P1", 2, 0.1, "toys"), (None, "O1", "P1", 1, 5.0, "toys")
    items = spark.createDataFrame([line, line, line, nameless, nameless], ORDER_ITEMS.schema)
    orders = spark.createDataFrame([("O1", "C1")], "order_id string, customer_id string")
    got = by(enrichment.order_line_balance(items, orders, orders.select("customer_id")), "fate", "lines", "line_value")
    assert (got["enriched"], got["duplicate"], got["rejected"]) == ((1, 0.2), (2, 0.4), (2, 10.0))
    none = enrichment.order_line_balance(items.limit(0), orders, orders.select("customer_id"))
    assert sorted(r["lines"] for r in none.collect()) == [0] * 5


def test_retention_counts_customers_of_each_first_month(spark, tiny):
    got = by(reports.customer_retention(spark, tiny), "cohort_month", "months_since", "customers", "cohort_size", "retention")
    assert got == {"2023-01": (0, 2, 2, 1.0), "2023-02": (0, 1, 1, 1.0)}


def test_net_amounts_are_shared_out_over_products(spark, tiny):
    got = by(reports.product_net_revenue(spark, tiny), "product_id", "orders", "net_revenue")
    assert got == {"P1": (3, pytest.approx(236.0)), "P2": (3, pytest.approx(334.0))}


def test_refunds_of_an_order_add_up(spark, tiny):
    assert [tuple(r) for r in reports.over_refunded_orders(spark, tiny).collect()] == [("O1", 1, 95.0, 90.0)]
    layer = CommerceLayer(spark, tiny)
    # Made-up returns: O7 (330.00) in three parts, one listed again; O2 (200.00) refunded exactly.
    rows = [
        ("R1", "O7", None, "a", 110.1), ("R1", "O7", "2023-02-09", "b", 110.1), ("R2", "O7", None, None, 110.0),
        ("R3", "O7", None, None, 110.0), ("R4", "O2", None, None, 199.9), ("R5", "O2", None, None, 0.1), ("R6", "O2", None, None, None),
    ]
    got = returns.over_refunded_orders(spark.createDataFrame(rows, RETURNS.schema), layer.clean_orders)
    assert [tuple(r) for r in got.collect()] == [("O7", 3, 330.1, 330.0)]


def test_pairs_need_enough_common_orders(spark):
    # Made-up baskets: A and B five times together, A with C four times.
    lines = [(f"O{i}", p) for i in range(5) for p in "AB"] + [(f"O{i}", "C") for i in range(4)] + [("O9", "A"), ("O9", None)]
    items = spark.createDataFrame(lines * 2, "order_id string, product_id string")
    got = products.frequent_product_pairs(items, items.select("order_id"))
    assert [tuple(r) for r in got.collect()] == [("A", "B", 5, 6, 5, 1.0)]


def test_history_keeps_changes_and_returning_states(spark):
    days = {f"{d}.csv": f"2023-03-0{d}T08:00:00" for d in range(1, 6)}
    states = ["new", "new", "sent", "new"]
    files = {f"{d}.csv": [f"O1,C1,2023-03-01,{state},10,0"] for d, state in enumerate(states, start=1)}
    files["3.csv"].insert(0, "O1,C1,2023-03-01,lost,10,0")  # made-up state that the same file overrides
    feed_lines = spark.createDataFrame(feed_rows(days, files), ORDER_FEED.schema)
    rows = sorted(feed.version_history(feed.versions(feed_lines)).collect(), key=lambda r: r["valid_from"])
    assert [(r["status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in rows] == [
        ("new", 1, 3, False), ("sent", 3, 4, False), ("new", 4, None, True),
    ]
