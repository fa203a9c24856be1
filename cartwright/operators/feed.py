"""Landed order files: parsing, quarantine, audit, versions and upsert.

The feed holds one row per landed line: ``file_name, arrived_at,
line_number, line``; line 1 of every file is the header.  A data line is
*quarantined* when it does not have exactly six fields, its order id field
is missing or empty, or its amount or discount field holds text that is not
a number.  All other data lines are *accepted*.

An accepted line with non-empty order and customer ids is a *version* of its
order.  The latest version of an order has the greatest ``arrived_at``, then
``line_number``, then ``file_name``; picking it is a ``max`` over a struct,
which combines map-side, so a hot order id never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.csv_fields import field, is_bad_number, split_fields, to_number
from cartwright.functions.dates import normalize_date
from cartwright.operators.cleaning import flag_negative_amount, require_keys
from cartwright.tables import CLEAN_ORDER_COLUMNS, FEED_HEADER, ORDERS, VERSION_COLUMNS

ORDER_FIELDS = ORDERS.columns
_TEXT_FIELDS = ORDER_FIELDS[:4]
_NUMBER_FIELDS = ORDER_FIELDS[4:]
VERSION_ORDER = VERSION_COLUMNS
QUARANTINE_COLUMNS = ["file_name", "line_number", "line", "field_count", "failed_columns"]
TYPED_COLUMNS = ["file_name", "line_number"] + ORDER_FIELDS


def data_lines(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("line_number") > F.lit(1))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Data lines with their fields, typed order columns and quarantine verdict.

    Adds ``field_count``, ``failed_columns`` (number columns whose field is
    present, non-empty and not a number, in schema order), ``quarantined``
    and the six typed order columns.
    """
    return _parse(data_lines(feed))


def _parse(lines: DataFrame) -> DataFrame:
    fields = F.col("_fields")
    typed = {name: field(fields, i + 1) for i, name in enumerate(_TEXT_FIELDS)}
    raw_numbers = {name: field(fields, i + 1 + len(_TEXT_FIELDS)) for i, name in enumerate(_NUMBER_FIELDS)}
    typed.update({name: to_number(text) for name, text in raw_numbers.items()})
    failed = F.array_compact(
        F.array(*[F.when(is_bad_number(text), F.lit(name)) for name, text in raw_numbers.items()])
    )
    return (
        lines
        .withColumn("_fields", split_fields("line"))
        .withColumns(typed)
        .withColumn("field_count", F.size(fields).cast("int"))
        .withColumn("failed_columns", failed)
        .withColumn(
            "quarantined",
            (F.col("field_count") != F.lit(len(ORDER_FIELDS)))
            | F.col("order_id").isNull()
            | (F.size("failed_columns") > F.lit(0)),
        )
        .drop("_fields")
    )


def typed_scan(feed: DataFrame) -> DataFrame:
    """Every data line with its file, line number and the six typed fields."""
    return parse_lines(feed).select(*TYPED_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Quarantined data lines with their field count and failing columns."""
    return parse_lines(feed).where(F.col("quarantined")).select(*QUARANTINE_COLUMNS)


def accepted(feed: DataFrame) -> DataFrame:
    """Accepted data lines, typed, with their landing columns."""
    return parse_lines(feed).where(~F.col("quarantined")).select("file_name", "arrived_at", "line_number", *ORDER_FIELDS)


def file_audit(feed: DataFrame) -> DataFrame:
    """Per landed file: data, quarantined and accepted line counts and header check.

    One pass: every line is parsed, and the counts are conditional
    aggregates per file.
    """
    is_data = F.col("line_number") > F.lit(1)
    header_ok = F.max(F.when(F.col("line_number") == F.lit(1), F.col("line") == F.lit(FEED_HEADER)))
    return _parse(feed).groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count_if(is_data).cast("long").alias("data_lines"),
        F.count_if(is_data & F.col("quarantined")).cast("long").alias("quarantined_lines"),
        F.count_if(is_data & ~F.col("quarantined")).cast("long").alias("accepted_lines"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
    )


def versions(feed: DataFrame) -> DataFrame:
    """Accepted lines with non-empty order and customer ids: order versions."""
    return accepted(feed).where(F.col("customer_id").isNotNull())


def latest_versions(version_rows: DataFrame) -> DataFrame:
    """The latest version of each order id, with ISO date, flag and ``arrived_at``."""
    packed = F.struct(*[F.col(c) for c in VERSION_ORDER + ORDER_FIELDS if c != "order_id"])
    latest = version_rows.groupBy("order_id").agg(F.max(packed).alias("_v")).select("order_id", "_v.*")
    out = latest.withColumn("order_date", normalize_date("order_date"))
    return flag_negative_amount(out).select(*CLEAN_ORDER_COLUMNS, "arrived_at", "line_number", "file_name")


def ingest_clean(accepted_rows: DataFrame) -> DataFrame:
    """Clean accepted lines like orders: dedup parsed fields, ISO dates, keys, flag."""
    deduped = accepted_rows.select(*ORDER_FIELDS).dropDuplicates()
    out = require_keys(deduped.withColumn("order_date", normalize_date("order_date")), ORDERS.required_columns)
    return flag_negative_amount(out).select(*CLEAN_ORDER_COLUMNS)


def upsert(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace every target row of an order id with a feed version by its latest version.

    Target rows of other order ids stay; new order ids are inserted.
    """
    kept = target.join(latest.select("order_id"), "order_id", "left_anti").select(*CLEAN_ORDER_COLUMNS)
    return kept.unionByName(latest.select(*CLEAN_ORDER_COLUMNS))


def order_changes(target: DataFrame, latest: DataFrame) -> DataFrame:
    """The orders that :func:`upsert` inserts or changes, with the columns that differ.

    An order is unchanged only if all its target rows equal its latest version;
    orders without a landed version never appear.  The values are those after the merge.
    """
    values = ORDER_FIELDS[1:]
    before = target.select("order_id", F.struct(*values).alias("_old"))
    differs = [F.bool_or(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))).alias(c) for c in values]
    compared = (
        latest.select("order_id", F.struct(*values).alias("_new"))
        .join(before, "order_id", "left")
        .groupBy("order_id")
        .agg(F.any_value("_new").alias("_new"), F.count("_old").alias("_rows"), F.struct(*differs).alias("_differs"))
    )
    is_new = F.col("_rows") == 0
    changed = F.array_compact(F.array(*[F.when(is_new | F.col(f"_differs.{c}"), F.lit(c)) for c in values]))
    return (
        compared.select(
            "order_id",
            F.when(is_new, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
            changed.alias("changed_columns"),
            "_new.*",
        )
        .where(F.size("changed_columns") > 0)
    )


def _count_between(col: str, low: int, high: int) -> F.Column:
    return F.count_if((F.col(col) >= F.lit(low)) & (F.col(col) <= F.lit(high)))


def arrival_lag(version_rows: DataFrame) -> DataFrame:
    """How late order versions land, per order month.

    The lag is the UTC calendar day of ``arrived_at`` minus the order date,
    in days.  Per ``yyyy-MM`` order month (NULL for undated versions):
    version count, versions landing 0-4, 5-19 and 20 or more days after the
    order, versions landing before their order date, and the largest lag.
    Sizes how far back late lines reach, which the streaming jobs must keep.
    """
    arrival_day = F.floor(F.unix_seconds("arrived_at") / F.lit(86400)).cast("int")
    order_day = F.unix_date(normalize_date("order_date").cast("date"))
    lag = (arrival_day - order_day).alias("_lag")
    month = F.substring(normalize_date("order_date"), 1, 7).alias("year_month")
    lagged = version_rows.select(month, lag)
    return lagged.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("versions"),
        _count_between("_lag", 0, 4).alias("lag_0_4"),
        _count_between("_lag", 5, 19).alias("lag_5_19"),
        F.count_if(F.col("_lag") >= 20).alias("lag_20_plus"),
        F.count_if(F.col("_lag") < 0).alias("before_order"),
        F.max("_lag").alias("max_lag_days"),
    )


def version_history(version_rows: DataFrame) -> DataFrame:
    """Every state an order was in, with the time span in which it held.

    Of versions that arrived together the last line counts, and a version that
    changes nothing adds no row.  The window sees one row per order and arrival
    time, so its partitions grow with landings, not with lines.
    """
    state = ORDER_FIELDS[1:]
    packed = F.struct("line_number", "file_name", *state)
    landed = version_rows.groupBy("order_id", "arrived_at").agg(F.max(packed).alias("_v")).select("order_id", "arrived_at", "_v.*")
    in_time = Window.partitionBy("order_id").orderBy("arrived_at")
    next_start = F.lead("arrived_at").over(in_time)
    return (
        landed.withColumn("order_date", normalize_date("order_date"))
        .withColumn("_state", F.struct(*state))
        .withColumn("_before", F.lag("_state").over(in_time))
        .where(~F.col("_state").eqNullSafe(F.col("_before")))
        .select("order_id", *state, F.col("arrived_at").alias("valid_from"), next_start.alias("valid_to"))
        .withColumn("is_current", F.col("valid_to").isNull())
    )
