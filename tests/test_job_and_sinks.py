"""Batch job, sinks, partition refresh and the quality gate, on the hand-sized fixture."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwright.operators import quality
from cartwright.operators.enrichment import ENRICHED_COLUMNS
from cartwright.plans import batch_job, feed_jobs, order_table, reports
from cartwright.plans.layer import CommerceLayer
from cartwright.sources import sinks
from tests.fixtures import feed_rows, write_tables


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up landed files: O2 changes month, O7 changes status, N1 is new.
    feed = feed_rows(
        {"a.csv": "2023-03-01T08:00:00", "b.csv": "2023-03-02T08:00:00"},
        {
            "a.csv": ["O2,C1,2023-02-15,done,200.00,0", "N1,C3,2023-02-20,done,10,0"],
            "b.csv": ["O7,C3,2023-02-01,returned,330.00,0", "bad line"],
        },
    )
    return write_tables(spark, tempfile.mkdtemp(prefix="cartwright-job-"), feed)


def _files(path: str) -> dict[str, int]:
    return {
        str(p.relative_to(path)): p.stat().st_mtime_ns
        for p in Path(path).rglob("*.parquet")
    }


def test_batch_job_outputs_and_rerun(spark, tiny):
    out = tempfile.mkdtemp(prefix="cartwright-out-")
    first = batch_job.run_batch_job(spark, tiny, out)
    assert first == {
        "rejected_shop_orders": 1, "rejected_order_items": 0, "rejected_customers": 0, "rejected_order_returns": 0,
        "enriched_rows": 6, "orphaned_items": 2, "return_stat_rows": 2, "negative_net_rows": 1, "top_refund_rows": 2,
    }
    csv_files = [f for f in os.listdir(f"{out}/top10_refund_customers") if f.endswith(".csv")]
    assert len(csv_files) == 1
    lines = Path(f"{out}/top10_refund_customers/{csv_files[0]}").read_text().splitlines()
    assert lines[0] == "customer_id,total_refund_amount" and lines[1].startswith("C1,")
    parts = sorted(os.listdir(f"{out}/enriched_orders"))
    assert "year=2023" in parts and "year=__HIVE_DEFAULT_PARTITION__" in parts
    before = spark.read.parquet(f"{out}/enriched_orders").count()
    assert batch_job.run_batch_job(spark, tiny, out) == first
    assert spark.read.parquet(f"{out}/enriched_orders").count() == before


def test_failed_gate_writes_nothing(spark, tiny):
    out = tempfile.mkdtemp(prefix="cartwright-out-")
    with pytest.raises(quality.QualityGateError, match="net_amount_not_negative: 1"):
        batch_job.run_batch_job(spark, tiny, out, strict=True)
    assert os.listdir(out) == []


def test_gate_raises_on_null_customer(spark):
    df = spark.createDataFrame([(None, 1.0), ("C1", 2.0)], "customer_id string, net_amount double")
    report = quality.evaluate(df, quality.job_rules()).collect()
    with pytest.raises(quality.QualityGateError, match="customer_id_not_null: 1"):
        quality.enforce(report)


def test_partition_read_prunes(spark, tiny):
    df = reports.enriched_partition_read(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert df.count() == 0


def test_refresh_rewrites_only_touched_months(spark, tiny):
    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-refresh-')}/enriched"
    sinks.write_partitioned(batch_job.with_calendar_partitions(layer.enriched), path)
    untouched = _files(f"{path}/year=__HIVE_DEFAULT_PARTITION__")
    new_enriched = reports.enrichment.enriched_orders(layer.with_customers_for(layer.upserted_orders), layer.clean_items)
    touched = feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for, layer.feed_latest)
    assert touched == [(2023, 1), (2023, 2)]
    assert _files(f"{path}/year=__HIVE_DEFAULT_PARTITION__") == untouched
    schema = layer.enriched.select(*ENRICHED_COLUMNS).schema
    got = sinks.read_partitioned(spark, path, schema)
    expected = batch_job.with_calendar_partitions(new_enriched)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    moved = got.where(F.col("order_id") == "O2").select("month").distinct().collect()
    assert [r["month"] for r in moved] == [2]
    again = feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for, layer.feed_latest)
    assert again == []
    assert sorted(map(tuple, sinks.read_partitioned(spark, path, schema).collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )


def test_emptied_partition_is_cleared(spark):
    path = f"{tempfile.mkdtemp(prefix='cartwright-empty-')}/t"
    df = spark.createDataFrame([("a", 2023, 1), ("b", 2023, 2)], "k string, year int, month int")
    sinks.write_partitioned(df, path)
    sinks.empty_partition(spark, path, df.select("k").schema, {"year": 2023, "month": 1})
    rows = spark.read.parquet(path).collect()
    assert [(r["k"], r["month"]) for r in rows] == [("b", 2)]


def test_csv_scan_binds_by_position_and_nulls_bad_numbers(spark):
    from cartwright.sources.loading import read_csv_table, split_rejects
    from cartwright.tables import ORDERS

    folder = tempfile.mkdtemp(prefix="cartwright-csv-")
    # Made-up order file: a non-number amount, a short row and an empty id.
    Path(f"{folder}/orders.csv").write_text(
        "order_id,customer_id,order_date,status,total_amount,discount_pct\n"
        "O1,C1,2023-01-01,done,100.00,10\n"
        "O8,C3,2023-02-02,done,oops,0\n"
        "O9,C3,2023-02-03\n"
        ",C1,2023-01-04,done,10.00,0\n"
    )
    df = read_csv_table(spark, f"{folder}/orders.csv", ORDERS)
    rows = {r["order_id"]: r for r in df.collect()}
    assert rows["O1"]["total_amount"] == 100.0 and rows["O1"]["discount_pct"] == 10.0
    assert rows["O8"]["total_amount"] is None and rows["O8"]["status"] == "done"
    assert rows["O9"]["status"] is None and rows["O9"]["total_amount"] is None
    good, rejected = split_rejects(df, ORDERS)
    assert good.count() == 3 and rejected.count() == 1


def test_full_write_replaces_the_whole_dataset(spark):
    path = f"{tempfile.mkdtemp(prefix='cartwright-replace-')}/t"
    sinks.write_partitioned(spark.createDataFrame([("a", 2022, 5), ("b", 2023, 1)], "k string, year int, month int"), path)
    sinks.write_partitioned(spark.createDataFrame([("c", 2023, 1)], "k string, year int, month int"), path)
    assert [(r["k"], r["year"], r["month"]) for r in spark.read.parquet(path).collect()] == [("c", 2023, 1)]
    assert not os.path.exists(f"{path}/year=2022")


def test_batch_upsert_in_place_and_rerun(spark, tiny):
    from cartwright.operators import feed
    from cartwright.tables import CLEAN_ORDER_COLUMNS

    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-upsert-')}/orders"
    order_table.create_orders(layer.clean_orders, path)
    untouched_before = _files(path)
    feed_jobs.upsert_orders_into(path, layer.raw_feed)
    expected = sorted(map(tuple, feed.upsert(layer.clean_orders, layer.feed_latest).select(*CLEAN_ORDER_COLUMNS).collect()), key=str)
    got = sorted(map(tuple, order_table.read_orders(spark, path).collect()), key=str)
    assert got == expected
    after = _files(path)
    for name, mtime in untouched_before.items():
        assert after.get(name) == mtime
    feed_jobs.upsert_orders_into(path, layer.raw_feed)
    assert sorted(map(tuple, order_table.read_orders(spark, path).collect()), key=str) == expected
    order_table.rewrite_orders(spark, path, f"{path}-2")
    assert spark.read.parquet(f"{path}-2").count() == len(expected)
    feed_jobs.upsert_orders_into(f"{path}-2", layer.raw_feed)
    assert sorted(map(tuple, order_table.read_orders(spark, f"{path}-2").collect()), key=str) == expected


def test_batch_ingest_writes_quarantine_and_orders(spark, tiny):
    from cartwright.operators import feed

    layer = CommerceLayer(spark, tiny)
    root = tempfile.mkdtemp(prefix="cartwright-ingest-")
    for _ in range(2):
        feed_jobs.ingest_feed(layer.raw_feed, f"{root}/orders", f"{root}/quarantine")
        quarantined = spark.read.parquet(f"{root}/quarantine").collect()
        assert [(r["line"], r["field_count"], r["failed_columns"]) for r in quarantined] == [("bad line", 1, [])]
        orders = sorted(map(tuple, spark.read.parquet(f"{root}/orders").collect()), key=str)
        assert orders == sorted(map(tuple, feed.ingest_clean(feed.accepted(layer.raw_feed)).collect()), key=str)
        assert len(orders) == 3


def test_batch_upsert_never_applies_an_older_version(spark, tiny):
    from cartwright.tables import ORDER_FEED

    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-upsert-old-')}/orders"
    order_table.create_orders(layer.clean_orders, path)
    feed_jobs.upsert_orders_into(path, layer.raw_feed)
    newer = sorted(map(tuple, order_table.read_orders(spark, path).collect()), key=str)
    # Made-up older landed file: versions of O2 and O7 that arrived before the ones applied.
    older = spark.createDataFrame(
        feed_rows(
            {"z.csv": "2023-02-25T08:00:00"},
            {"z.csv": ["O2,C1,2023-01-08,lost,1,0", "O7,C3,2023-02-01,lost,1,0"]},
        ),
        ORDER_FEED.schema,
    )
    feed_jobs.upsert_orders_into(path, older)
    assert sorted(map(tuple, order_table.read_orders(spark, path).collect()), key=str) == newer


def test_arrival_lag_buckets(spark, tiny):
    rows = reports.feed_arrival_lag(spark, tiny).collect()
    assert [tuple(r) for r in rows] == [("2023-02", 3, 0, 2, 1, 0, 29)]


def test_job_from_csv_files_stores_rejects_and_orphans(spark, tiny):
    from cartwright.sources.sinks import CSV_AS_WRITTEN
    from cartwright.tables import SOURCE_TABLES

    folder, out = (tempfile.mkdtemp(prefix=f"cartwright-{x}-") for x in ("csv-in", "csv-out"))
    for spec in SOURCE_TABLES:
        rows = spark.read.parquet(f"{tiny}/{spec.name}.parquet")
        rows.write.options(header=True, emptyValue="", **CSV_AS_WRITTEN).csv(f"{folder}/{spec.name}.csv")
    metrics = batch_job.run_batch_job(spark, folder, out, source_format="csv")
    assert metrics == batch_job.run_batch_job(spark, tiny, tempfile.mkdtemp(prefix="cartwright-out-"))
    assert spark.read.parquet(f"{out}/rejected/shop_orders").count() == metrics["rejected_shop_orders"] == 1
    assert spark.read.parquet(f"{out}/orphaned_items").count() == metrics["orphaned_items"]
    assert spark.read.parquet(f"{out}/enriched_orders").count() == metrics["enriched_rows"]


def test_csv_file_without_line_breaks_is_split(spark):
    from cartwright.sources.loading import read_source
    from cartwright.tables import ORDERS

    folder = tempfile.mkdtemp(prefix="cartwright-split-")
    # Made-up orders, one of them with a quoted comma.
    lines = [f'O{i},C1,2023-01-01,"done, {i}",{i}.5,0' for i in range(5_000)]
    Path(f"{folder}/shop_orders.csv").write_text("\n".join([",".join(ORDERS.columns), *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = (read_source(spark, folder, ORDERS, f) for f in ("csv", "csv_lines"))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert sorted(split.collect()) == sorted(whole.collect()) and split.count() == 5_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_file_keeps_spaces_and_quotes(spark):
    path = f"{tempfile.mkdtemp(prefix='cartwright-spaces-')}/t"
    rows = [(" C1 ", 1.5), ('a "b", \\c', 2.0), ("two\nlines", None)]
    df = spark.createDataFrame(rows, "customer_id string, total double")
    sinks.write_single_csv(df, path)
    assert sorted(map(tuple, sinks.read_csv(spark, path, df.schema).collect())) == sorted(rows)


def test_loading_logs_rejects(spark, tiny, caplog):
    with caplog.at_level("INFO", logger="cartwright.sources.loading"):
        reports.reject_report(spark, tiny).collect()
    assert any("shop_orders: 1 of" in m for m in caplog.messages) and len(caplog.messages) == 4


def test_full_comparison_repairs_a_stopped_refresh(spark, tiny, monkeypatch):
    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-half-')}/enriched"
    sinks.write_partitioned(batch_job.with_calendar_partitions(layer.enriched), path)

    def lose_months(df, target, *args):
        """Stop after the old files of the touched months are gone, as a crash inside a commit can."""
        for r in df.select("year", "month").distinct().collect():
            sinks.empty_partition(spark, target, layer.enriched.schema, r.asDict())
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sinks, "overwrite_partitions", lose_months)
        feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for, layer.feed_latest)
    assert feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for)
    assert feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, layer.enriched_for) == []
    expected = reports.enriched_partition_refresh(spark, tiny)
    got = sinks.read_partitioned(spark, path, layer.enriched.schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_refresh_empties_a_month_that_lost_its_orders(spark, tiny):
    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-lost-')}/enriched"
    sinks.write_partitioned(batch_job.with_calendar_partitions(layer.enriched), path)
    month = F.substring("order_date", 1, 7)
    lost = layer.enriched.where(month.isNotNull()).select(month).first()[0]
    fewer = layer.clean_orders.where(month.isNull() | (month != lost))
    touched = feed_jobs.refresh_enriched(spark, path, fewer, layer.enriched_for, layer.clean_orders)
    assert touched == [(int(lost[:4]), int(lost[5:]))]
    got = sinks.read_partitioned(spark, path, layer.enriched.schema)
    assert sorted(map(str, got.collect())) == sorted(
        map(str, batch_job.with_calendar_partitions(layer.enriched_for(fewer)).collect())
    )


def test_refresh_builds_only_the_changed_orders_anew(spark, tiny):
    layer = CommerceLayer(spark, tiny)
    path = f"{tempfile.mkdtemp(prefix='cartwright-changed-')}/enriched"
    sinks.write_partitioned(batch_job.with_calendar_partitions(layer.enriched), path)
    built = []

    def enriched_for(orders):
        built.extend(r["order_id"] for r in orders.select("order_id").collect())
        return layer.enriched_for(orders)

    assert feed_jobs.refresh_enriched(spark, path, layer.upserted_orders, enriched_for, layer.feed_latest)
    assert sorted(built) == ["N1", "O2", "O7"]


def test_marks_split_rows_by_key(spark):
    from cartwright.operators import key_marks

    rows = spark.range(20_000).select(F.concat(F.lit("K"), "id").alias("k"), "id").unionByName(
        spark.createDataFrame([(None, -1)], "k string, id long")
    )
    marks = key_marks.mark_keys(rows.where("id % 4 = 0"), "k")
    hit, rest = ({r["id"] for r in f(rows, marks, "k").collect()} for f in (key_marks.marked, key_marks.unmarked))
    assert hit >= set(range(0, 20_000, 4)) and len(hit) < 5_050
    assert not hit & rest and len(hit) + len(rest) == 20_001


def test_order_lines_are_shuffled_once_for_their_join(spark, tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = CommerceLayer(spark, tiny).enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert "SortMergeJoin [order_id" in plan and not [s for s in shuffles if "item_id" in s]


def test_batch_job_shuffles_order_lines_once(spark, tiny, monkeypatch):
    plans = []

    class Recorded(batch_job.Materialized):
        def __init__(self, df, label):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().__init__(df, label)

    monkeypatch.setattr(batch_job, "Materialized", Recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch_job.run_batch_job(spark, tiny, tempfile.mkdtemp(prefix="cartwright-out-"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only lines without an order id are shuffled on all columns; their branch comes last, after the join.
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning(" in line]
    assert ["item_id" in s for s in shuffles] == [False] * (len(shuffles) - 1) + [True]
