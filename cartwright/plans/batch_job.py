"""The whole batch job: load, reject, clean, enrich, analyse returns, gate, write.

Outputs under ``output_dir``:

* ``enriched_orders/`` — the enriched lines as Parquet by ``year``/``month``,
  NULL-dated rows in the default partition; each run replaces the dataset;
* ``top10_refund_customers/`` — one headed CSV file;
* ``rejected/<table>/`` — every row rejected for a NULL first column;
* ``orphaned_items/`` — order lines without a clean order.

Each run replaces all of them.

Enriched rows and orphaned lines are computed in one join and written once
to the shared checkpoint folder; the quality gate, the writes and the
summary counts all scan that table instead of recomputing the joins.  The gate runs to completion before
the first output is written: a failed ``fail`` rule raises and leaves earlier
outputs untouched.  A rerun, or a restart after a stop, ends with the same
outputs because every write replaces its target.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartwright.operators import enrichment, quality, returns
from cartwright.plans.layer import CommerceLayer
from cartwright.sources import sinks
from cartwright.sources.loading import load_counts, store_rejects
from cartwright.sources.scratch import Materialized
from cartwright.tables import SOURCE_TABLES

log = logging.getLogger(__name__)

ENRICHED_DIR = "enriched_orders"
REFUND_DIR = "top10_refund_customers"
REJECTED_DIR = "rejected"
ORPHAN_DIR = "orphaned_items"


def with_calendar_partitions(df):
    day = F.try_to_date(F.col("order_date"), "yyyy-MM-dd")
    return df.withColumn("year", F.year(day).cast("int")).withColumn("month", F.month(day).cast("int"))


def run_batch_job(spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False, top_k: int = 10,
                  source_format: str = "parquet") -> dict[str, int]:
    """Run the job; returns its summary metrics.

    Reads ``<data_dir>/<table>.parquet``, or ``.csv`` with ``source_format="csv"`` (``"csv_lines"`` if no value
    holds a line break, so that large files are split).

    ``strict`` makes a negative ``net_amount`` fail the run instead of
    warning.  Raises :class:`~cartwright.operators.quality.QualityGateError`
    before any write when a failing rule is violated.
    """
    out = output_dir.rstrip("/")
    counts = load_counts(spark, data_dir, source_format=source_format).collect()
    metrics = {f"rejected_{r['table_name']}": int(r["rejected_rows"]) for r in counts}
    metrics = {f"rejected_{s.name}": metrics[f"rejected_{s.name}"] for s in SOURCE_TABLES}

    layer = CommerceLayer(spark, data_dir, source_format=source_format)
    lines = enrichment.classified_lines(
        layer.clean_orders, layer.clean_customers, layer.lines_by_order, layer.broadcast_rows, layer.customer_row_bound
    ).unionByName(enrichment.lines_without_order(layer.clean_items), allowMissingColumns=True)
    with Materialized(with_calendar_partitions(lines), "batch-lines") as staged:
        enriched, orphans = enrichment.split_lines(staged)
        report = quality.evaluate(enriched, quality.job_rules(strict)).collect()
        quality.enforce(report)
        negative = next(r["violations"] for r in report if r["rule"] == "net_amount_not_negative")

        store_rejects(spark, data_dir, f"{out}/{REJECTED_DIR}", source_format=source_format)
        sinks.write_table(orphans, f"{out}/{ORPHAN_DIR}")
        sinks.write_partitioned(enriched, f"{out}/{ENRICHED_DIR}")

        stats, flagged = returns.return_analysis(layer.clean_returns, enriched)
        sinks.write_single_csv(returns.top_refund_customers(flagged, top_k), f"{out}/{REFUND_DIR}")
        top_rows = spark.read.option("header", True).csv(f"{out}/{REFUND_DIR}").count()

        kinds = {r[0]: r[1] for r in staged.groupBy(enrichment.LINE_KIND).count().collect()}
        metrics.update(
            enriched_rows=int(kinds.get(enrichment.ENRICHED, 0)),
            orphaned_items=int(kinds.get(enrichment.ORPHAN, 0)),
            return_stat_rows=stats.count(),
            negative_net_rows=int(negative),
            top_refund_rows=int(top_rows),
        )
    log.info("batch job finished: %s", metrics)
    return metrics


def metrics_frame(spark: SparkSession, metrics: dict[str, int]):
    return spark.createDataFrame([(k, int(v)) for k, v in metrics.items()], "metric string, value long")
