"""Visits, funnels, order states and their streams on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwright.operators import as_of, audience, visits
from cartwright.streaming import event_stream, feed_stream, sales_close
from cartwright.tables import EVENTS, ORDER_FEED
from tests.fixtures import feed_rows

START = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def at(minutes: float = 0, micros: int = 0) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


@pytest.fixture(scope="module")
def events(spark):
    def make(rows):
        """Rows of (user, time, type); ids are given in order."""
        return spark.createDataFrame([(i, t, u, kind, 1.0, None) for i, (u, t, kind) in enumerate(rows)], EVENTS.schema)

    return make


def naive(rows):
    return sorted(tuple(x.replace(tzinfo=dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in rows)


def sessions_of(table):
    micros = [F.unix_micros(c).alias(c) for c in ("started_at", "ended_at")]
    base = int(START.timestamp()) * 1_000_000
    rows = visits.user_sessions(table).select("user_id", *micros, "events", "purchases").collect()
    return sorted((r[0], (r[1] - base) / 60e6, (r[2] - base) / 60e6, r[3], r[4]) for r in rows)


def test_visits_end_after_a_gap_of_more_than_half_an_hour(events):
    rows = [(1, at(0), "view"), (1, at(30), "purchase"), (1, at(60), None), (1, at(90, 60_000_000), "view")]
    rows += [(2, at(5), "purchase"), (2, at(5), "purchase"), (None, at(5), "view"), (2, None, "view")]
    table = events(rows)
    assert sessions_of(table.unionByName(table)) == [(1, 0, 60, 3, 1), (1, 91, 91, 1, 0), (2, 5, 5, 2, 2)]
    just_over = events([(1, at(0), "view"), (1, at(30, 1), "view")])
    assert len(sessions_of(just_over)) == 2


def test_a_very_active_user_reaches_windows_as_half_hours(spark, events):
    hot = spark.range(50_000).select(
        F.col("id").alias("event_id"),
        F.timestamp_micros(F.lit(int(START.timestamp() * 1e6)) + F.col("id") * 1_000_000).alias("ts"),
        F.lit(7).cast("long").alias("user_id"),
        F.lit("view").alias("event_type"),
        F.lit(0.0).alias("value"),
        F.lit(None).cast("string").alias("props"),
    )
    assert sessions_of(hot) == [(7, 0, 49_999 / 60, 50_000, 0)]


def test_visits_that_close_as_others_start_do_not_overlap(events):
    rows = [(1, at(0), "view"), (2, at(30), "view"), (3, at(45), "view"), (4, at(200), "view")]
    got = visits.peak_concurrent_visits(visits.user_sessions(events(rows))).orderBy("hour").collect()
    # 23:00 to 02:00; user 1 closes at 23:30 as user 2 starts, and user 2 closes at midnight exactly.
    assert [(r["started"], r["peak"]) for r in got] == [(3, 2), (0, 1), (0, 0), (1, 1)]
    assert visits.peak_concurrent_visits(visits.user_sessions(events([]))).count() == 0


def test_funnel_steps_must_follow_each_other_within_a_day(events):
    day = 24 * 60
    rows = [
        (1, at(0), "view"), (1, at(10), "click"), (1, at(day), "purchase"),  # all steps, the last just in time
        (2, at(0), "view"), (2, at(0), "click"), (2, at(5), "purchase"),  # a click at the same instant is not later
        (3, at(0), "view"), (3, at(1), "purchase"), (3, at(2), "click"),  # a purchase before the click
        (4, at(0), "view"), (4, at(3), "view"), (4, at(4), "click"), (4, at(day + 2), "purchase"),
        (5, at(0), "view"), (5, at(day, 1), "click"),
    ]  # fmt: off
    table = events(rows)
    got = visits.purchase_funnel(table.unionByName(table)).orderBy("step").collect()
    assert [tuple(r)[2:] for r in got] == [(6, 5, 1.0), (4, 3, 4 / 6), (2, 2, 2 / 6)]
    assert [tuple(r)[2:] for r in visits.purchase_funnel(events([])).orderBy("step").collect()] == [(0, 0, None)] * 3


def test_returns_get_the_state_of_their_day(spark):
    def version(order, hours, line, status, amount=1.0):
        return order, START + dt.timedelta(hours=hours), line, "f", status, amount, None

    schema = "order_id string, arrived_at timestamp, line_number int, file_name string, status string, total_amount double, discount_pct double"
    rows = [version("A", 0, 2, "pending"), version("A", 0, 3, "shipped"), version("A", 0.9, 2, "packed", None), version("A", 1, 9, "late")]
    versions = spark.createDataFrame(rows, schema)
    returns = [("r1", "A", "2024-01-01"), ("r2", "A", "2023-12-31"), ("r3", "A", "2024-01-02"), ("r4", "B", "2024-01-02")]
    returns += [("r5", None, "2024-01-02"), ("r6", "A", None), ("r7", "A", "2024-03-01")] + [("hot", "A", "2024-01-01")] * 3_000
    table = spark.createDataFrame([(*r, 1.0) for r in returns], "return_id string, order_id string, return_date string, refund_amount double")
    got = as_of.return_order_states(table, versions).groupBy("return_id", "status", "total_amount").count().collect()
    expected = {"r1": "packed", "r2": None, "r3": "late", "r4": None, "r5": None, "r6": None, "r7": "late", "hot": "packed"}
    assert {r["return_id"]: r["status"] for r in got} == expected
    assert {r["return_id"]: r["count"] for r in got}["hot"] == 3_000
    assert {r["return_id"]: r["total_amount"] for r in got}["r1"] is None  # not filled from an older version


def test_signup_matches_equal_the_table_join_across_a_restart(spark, events):
    rows = [(u, at(60 * h + u), kind) for h in range(0, 200, 5) for u in range(5) for kind in ("signup", "purchase", "view")]
    rows += [(9, at(12_000), "signup"), (9, at(12_000), "purchase"), (9, at(12_000 + 1_440), "purchase"), (9, at(13_441), "purchase")]
    table = events(rows).orderBy("ts")
    root = tempfile.mkdtemp()
    for k, part in enumerate((table.where(F.col("ts") < F.lit(at(6_000))), table.where(F.col("ts") >= F.lit(at(6_000))))):
        for piece in range(2):
            # The first event of each part lands twice.
            part.where(F.col("event_id") % 2 == piece).unionByName(part.limit(1)).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = event_stream.event_stream(spark, f"{root}/in")
        query = event_stream.start_signup_purchases(stream, f"{root}/out", f"{root}/progress", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    expected = event_stream.signup_purchases(table)
    assert naive(spark.read.parquet(f"{root}/out").collect()) == naive(expected.collect())
    assert {r["purchase_at"] for r in expected.where("user_id = 9").collect()} == {
        r["ts"] for r in table.where("user_id = 9 and event_type = 'purchase'").orderBy("ts").limit(2).collect()
    }
    kept = sum(op.numRowsTotal for p in query.recentProgress[-1:] for op in p.stateOperators)
    assert kept < len(rows) / 2  # what can't match any more is forgotten


def test_days_close_once_and_late_lines_are_set_apart(spark):
    landings = {
        "a.csv": ("2024-01-02T10:00:00", ["K1,C1,2024-01-01,pending,100,10", "K1,C1,2024-01-01,pending,80,0", "K2,C1,,new,5,0"]),
        "b.csv": ("2024-01-20T10:00:00", ["K1,C1,2024-01-01,shipped,50,0", "K3,C2,2024-01-01,new,,0", "K4,C2,2024-01-15,new,7,0"]),
        "c.csv": ("2024-01-21T00:00:00", ["K1,C1,2024-01-01,returned,1,0", "K5,C2,2023-11-01,new,3,0"]),
        "d.csv": ("2024-02-04T00:00:00", ["K1,C1,2024-01-01,returned,2,0", "K4,C2,2024-01-15,new,9,0", "K6,C2,2024-01-16,new,9,0"]),
    }
    root = tempfile.mkdtemp()
    published = []
    for stop in (["a.csv"], ["b.csv", "c.csv"], ["d.csv"]):
        for name in stop:
            time, lines = landings[name]
            spark.createDataFrame(feed_rows({name: time}, {name: lines}), ORDER_FEED.schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = feed_stream.landing_stream(spark, f"{root}/in", 1)
        query = sales_close.start_daily_close(stream, f"{root}/sales", f"{root}/progress", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        published.append({r["order_date"]: tuple(r)[1:] for r in sales_close.read_daily_sales(spark, f"{root}/sales").collect()})
    assert published[0] == {None: (0, None, 1)}
    assert published[1] == {None: (0, None, 1), "2024-01-01": (2, 50.0, 1), "2023-11-01": (0, None, 1)}
    assert published[2] == published[1] | {"2024-01-01": (2, 50.0, 2), "2024-01-15": (1, 7.0, 1)}


def test_active_users_come_from_stored_days(spark, events):
    rows = [(u, at(1_440 * day), "view") for day in (0, 1, 9, 40) for u in range(day * 200, day * 200 + 1_000)]
    path = f"{tempfile.mkdtemp()}/users"
    table = events(rows)
    audience.store_daily_users(table, path)
    first = sorted(map(tuple, audience.trailing_active_users(spark, path).collect()))
    audience.store_daily_users(table.where(F.col("ts") < F.lit(at(2_000))), path)  # two days again
    assert sorted(map(tuple, audience.trailing_active_users(spark, path).collect())) == first
    assert len(first) == 41

    def users(day: int, span: int) -> int:
        return len({u for u, t, _ in rows if day - span < (t - START).days <= day})

    for day, row in enumerate(first):
        assert row[1:] == pytest.approx([users(day, n) for n in (1, 7, 30)], rel=0.05)


def test_properties_of_events_are_profiled(spark):
    texts = ['{"a": 1, "b": null}', '{"a": "1", "c": {"a": []}}', '{"\\u0061": [], "b": false}', "{}", "[1]", "nope", "", None, '{"a": 1} x', '{"a": 2.5}', '{"a": 1}]', '{"a": 1}}']
    table = spark.createDataFrame([(i, None, None, None, None, t) for i, t in enumerate(texts * 2)], EVENTS.schema)
    got = {r["property"]: tuple(r)[1:] for r in audience.event_props_profile(table).collect()}
    assert got == {
        "a": (8, 8, ["array", "number", "string"], 8 / 24),
        "b": (4, 2, ["boolean", "null"], 2 / 24),
        "c": (2, 2, ["object"], 2 / 24),
        None: (12, 0, [], 0.0),
    }
