"""Data-quality rules: a violation predicate, a name and a severity.

All rules over one table are evaluated in a single aggregate (one
``count_if`` each), giving a report of ``rule, severity, violations,
passed``.  :func:`enforce` turns a report into an action: a failed
``fail`` rule raises :class:`QualityGateError`; a failed ``warn`` rule is
logged and the job carries on.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

FAIL = "fail"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    violation: Column
    severity: str = FAIL


class QualityGateError(ValueError):
    """Raised when a rule of severity ``fail`` has violations."""


def customer_id_not_null(severity: str = FAIL) -> Rule:
    return Rule("customer_id_not_null", F.col("customer_id").isNull(), severity)


def net_amount_not_negative(severity: str = WARN) -> Rule:
    return Rule("net_amount_not_negative", F.col("net_amount") < F.lit(0), severity)


def job_rules(strict: bool = False) -> list[Rule]:
    """The enriched-table rules of the batch job; ``strict`` fails on negative nets."""
    return [customer_id_not_null(FAIL), net_amount_not_negative(FAIL if strict else WARN)]


def evaluate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One report row per rule, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(r.violation).alias(f"_v{i}") for i, r in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.col(f"_v{i}").cast("long").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        counts.select(F.inline(entries))
        .withColumn("passed", F.col("violations") == F.lit(0))
    )


def enforce(report_rows) -> None:
    """Log warnings and raise on failed ``fail`` rules (rows of :func:`evaluate`)."""
    failed = []
    for row in report_rows:
        if row["passed"]:
            continue
        if row["severity"] == FAIL:
            failed.append(f"{row['rule']}: {row['violations']} violating row(s)")
        else:
            log.warning("quality warning %s: %d violating row(s)", row["rule"], row["violations"])
    if failed:
        raise QualityGateError("quality gate failed: " + "; ".join(failed))
