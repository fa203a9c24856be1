"""Date normalisation, CSV field splitting, number rule and quarantine verdicts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwright.functions import csv_fields, money
from cartwright.functions.dates import normalize_date
from cartwright.operators import analytics, cleaning, feed
from cartwright.tables import ORDER_FEED, ORDERS


def test_date_rule(spark):
    cases = {
        "2023-01-08": "2023-01-08",
        "08/01/2023": "2023-01-08",
        "31/02/2023": None,
        "2023-02-29": None,
        "2024-02-29": "2024-02-29",
        "2021-3-7": None,
        " 2023-01-08": None,
        "2023-01-08 ": None,
        "2023-01-08T10:00": None,
        "23-01-08": None,
        "12021-03-07": None,
        "2023‐01‐08": None,
        "01/13/2023": None,
        "not-a-date": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["iso"] for r in df.select("d", normalize_date("d").alias("iso")).collect()}
    assert got == cases


def test_date_rule_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2023-03-12",), ("05/11/2023",)], "d string")
    before = df.select(normalize_date("d")).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(normalize_date("d")).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dedup_happens_before_normalising(spark):
    rows = [
        ("O1", "C1", "2023-01-08", "done", 1.0, 0.0),
        ("O1", "C1", "08/01/2023", "done", 1.0, 0.0),
        ("O1", "C1", "2023-01-08", "done", 1.0, 0.0),
    ]
    df = spark.createDataFrame(rows, ORDERS.schema)
    clean = cleaning.clean_orders(df).collect()
    assert len(clean) == 2 and {r["order_date"] for r in clean} == {"2023-01-08"}
    assert cleaning.dedup_exact(cleaning.dedup_exact(df)).count() == cleaning.dedup_exact(df).count() == 2


def test_zero_month_total_gives_null_share(spark):
    rows = spark.createDataFrame(
        [("2023-05-01", "a", 100.0), ("2023-05-02", "b", -100.0), ("2023-06-01", "a", 5.0)],
        "order_date string, category string, net_amount double",
    )
    got = {(r["year_month"], r["category"]): r["revenue_share_pct"] for r in analytics.category_revenue_share(rows).collect()}
    assert got == {("2023-05", "a"): None, ("2023-05", "b"): None, ("2023-06", "a"): 100.0}


def test_rolling_window_spans_eight_calendar_days_in_any_zone(spark):
    rows = spark.createDataFrame(
        [("C1", "2023-10-29"), ("C1", "2023-11-05"), ("C1", "2023-11-06"), ("C1", None), ("C1", None), ("C2", "2023-11-05")],
        "customer_id string, order_date string",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = sorted(
                (r["customer_id"], r["order_date"] or "", r["rolling_7d_order_count"])
                for r in analytics.rolling_order_counts(rows).collect()
            )
            assert got == [
                ("C1", "", 2), ("C1", "", 2),
                ("C1", "2023-10-29", 1), ("C1", "2023-11-05", 2), ("C1", "2023-11-06", 2),
                ("C2", "2023-11-05", 1),
            ], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _feed(spark, lines):
    at = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("f.csv", at, 1, "order_id,customer_id,order_date,status,total_amount,discount_pct")]
    rows += [("f.csv", at, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ORDER_FEED.schema)


def test_csv_fields_numbers_and_quarantine(spark):
    # Made-up landed lines covering each field rule.
    lines = [
        'A1,C1,2023-01-01,"shipped, partial",12.50,10',
        'A2,C1,2023-01-01,done,"1,204.50",5',
        "A3,C1,2023-01-01,done,-3,5%",
        "A4,,2023-01-01,done,,",
        ",C1,2023-01-01,done,1,0",
        "A6,C1,2023-01-01,done,1",
        "A7,C1,2023-01-01,done,1,0,extra",
        'A8,C1,2023-01-01,""," 12.5",0',
        "A9,C1,2023-01-01,done,12.,0",
    ]
    parsed = {r["line_number"]: r for r in feed.parse_lines(_feed(spark, lines)).collect()}
    p = {n - 1: r for n, r in parsed.items()}
    assert p[1]["status"] == "shipped, partial" and p[1]["total_amount"] == 12.5 and not p[1]["quarantined"]
    assert p[2]["total_amount"] is None and p[2]["failed_columns"] == ["total_amount"] and p[2]["quarantined"]
    assert p[3]["total_amount"] == -3.0 and p[3]["failed_columns"] == ["discount_pct"]
    assert p[4]["customer_id"] is None and p[4]["total_amount"] is None and p[4]["failed_columns"] == []
    assert not p[4]["quarantined"]
    assert p[5]["order_id"] is None and p[5]["quarantined"]
    assert p[6]["field_count"] == 5 and p[6]["discount_pct"] is None and p[6]["quarantined"]
    assert p[7]["field_count"] == 7 and p[7]["discount_pct"] == 0.0 and p[7]["quarantined"]
    assert p[8]["status"] is None and p[8]["failed_columns"] == ["total_amount"]
    assert p[9]["failed_columns"] == ["total_amount"]
    audit = feed.file_audit(_feed(spark, lines)).first()
    assert (audit["data_lines"], audit["quarantined_lines"], audit["accepted_lines"], audit["header_ok"]) == (9, 7, 2, True)


def test_latest_version_order(spark):
    early = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 1, 2)
    rows = [
        ("b.csv", late, 2, "X1,C1,2023-01-01,shipped,10,0"),
        ("a.csv", late, 2, "X1,C1,2023-01-01,delivered,10,0"),
        ("c.csv", early, 9, "X1,C1,2023-01-01,pending,10,0"),
        ("c.csv", early, 3, "X2,C2,08/01/2023,pending,-1,0"),
        ("d.csv", late, 3, "X2,,2023-01-01,lost,1,0"),
    ]
    latest = {r["order_id"]: r for r in feed.latest_versions(feed.versions(spark.createDataFrame(rows, ORDER_FEED.schema))).collect()}
    assert latest["X1"]["status"] == "shipped"
    assert latest["X2"]["status"] == "pending" and latest["X2"]["order_date"] == "2023-01-08"
    assert latest["X2"]["is_negative_amount"] is True


def test_rules_stay_on_the_jvm(spark):
    df = spark.createDataFrame([("2023-01-01",)], "d string").select(normalize_date("d"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_split_dense_rank_equals_plain_window(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.05 else float(rng.randint(-50, 400))
        rows.append((group, f"k{i}", value))
    rows.append(("only_nulls", "z", None))
    df = spark.createDataFrame(rows, "g string, k string, v double").withColumn("v", F.col("v").cast("decimal(38,10)"))
    plain = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    split = analytics.split_dense_rank(df, "g", "v", "r", splits=8)
    assert sorted(map(tuple, split.select("g", "k", "r").collect()), key=str) == sorted(
        map(tuple, plain.select("g", "k", "r").collect()), key=str
    )


def test_csv_quotes_and_numbers_as_written(spark):
    # Made-up lines: doubled quotes, a quote inside a field, an open quote.
    lines = ['1,"shipped ""x"", partial",3', 'ab"c,d"e,2,3', '"a"b,2', '"open,2']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    fields = csv_fields.split_fields("line")
    got = df.select(F.array(*[csv_fields.field(fields, k) for k in (1, 2, 3)]), F.size(fields)).orderBy("i").collect()
    assert [tuple(r) for r in got] == [
        (["1", 'shipped ""x"", partial', "3"], 3), (['ab"c,d"e', "2", "3"], 3), (['"a"b', "2", None], 2), (['"open,2', None, None], 1)
    ]
    texts = spark.createDataFrame([("10",), ("10\r",), ("10\u2028",), ("10\n",), ("-1.5",)], "t string")
    assert [r[0] for r in texts.select(csv_fields.to_number("t")).collect()] == [10.0, None, None, None, -1.5]


def test_amounts_beyond_exact_sums_are_never_skipped(spark):
    df = spark.createDataFrame([(1e29,), (1.0,)], "v double")
    with pytest.raises(Exception, match="too large for an exact sum"):
        df.select(money.exact_sum("v")).collect()
    odd = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (2.5,)], "v double")
    assert float(odd.select(money.exact_sum("v")).first()[0]) == 2.5
