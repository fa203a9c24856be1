"""Cleaning rules, driven by the table declarations.

Order of steps matters and is kept deliberately: exact duplicates are removed
on the *raw* rows first, and only then are dates normalised and labels
folded.  Rows that differ only in date spelling or casing therefore both
survive, and a key can occur more than once after cleaning.  Nothing is ever
deduplicated by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.dates import normalize_date
from cartwright.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, TableSpec


def dedup_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns (NULL equals NULL)."""
    return df.dropDuplicates()


def drop_rejected(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a NULL first column."""
    return df.where(F.col(spec.key).isNotNull())


def normalize_dates(df: DataFrame, columns) -> DataFrame:
    """Replace each raw date text column by its ISO text, or NULL."""
    return df.withColumns({c: normalize_date(c) for c in columns}) if columns else df


def fold_case(df: DataFrame, columns) -> DataFrame:
    """Lower-case the given text columns; spaces are kept."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns}) if columns else df


def require_keys(df: DataFrame, columns) -> DataFrame:
    """Keep rows whose given columns are all non-NULL."""
    return df.dropna(how="any", subset=list(columns)) if columns else df


def flag_negative_amount(df: DataFrame, amount: str = "total_amount", flag: str = "is_negative_amount") -> DataFrame:
    """Add ``flag`` = ``amount < 0``; NULL when the amount is NULL.  No row is dropped."""
    return df.withColumn(flag, F.col(amount) < F.lit(0))


def clean_by_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject, dedup raw rows, then normalise dates, fold case and require keys."""
    out = dedup_exact(drop_rejected(df, spec))
    out = normalize_dates(out, spec.date_columns)
    out = fold_case(out, spec.folded_columns)
    return require_keys(out, spec.required_columns)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Dedup, ISO order dates, require order and customer ids, flag negative totals."""
    return flag_negative_amount(clean_by_spec(raw_orders, ORDERS))


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """Drop rejected lines and exact duplicates; NULL or unknown orders stay."""
    return clean_by_spec(raw_items, ORDER_ITEMS)


def clean_lines_by_order(raw_items: DataFrame) -> DataFrame:
    """The clean order lines that have an order id, with the lines of an order in one partition.

    Copies are removed within these partitions, so a join on ``order_id`` shuffles the lines no second time.
    """
    return clean_by_spec(raw_items.where(F.col("order_id").isNotNull()).repartition("order_id"), ORDER_ITEMS)


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Drop rejected rows and duplicates, ISO signup dates, lower-case tiers."""
    return clean_by_spec(raw_customers, CUSTOMERS)


def clean_returns(raw_returns: DataFrame) -> DataFrame:
    """Drop rejected rows and duplicates, ISO return dates."""
    return clean_by_spec(raw_returns, RETURNS)


CLEANERS = {
    ORDERS.name: clean_orders,
    ORDER_ITEMS.name: clean_order_items,
    CUSTOMERS.name: clean_customers,
    RETURNS.name: clean_returns,
}


def clean_tables(good: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each table of ``{name: good rows}`` by its own rule."""
    return {name: CLEANERS[name](df) for name, df in good.items()}


def repeated_keys(df: DataFrame, key: str, distinct_of: str | None = None, distinct_alias: str = "distinct") -> DataFrame:
    """Keys occurring in two or more rows, with their row count.

    With ``distinct_of``, also count distinct non-NULL values of that column
    among the key's rows.
    """
    aggs = [F.count(F.lit(1)).alias("clean_rows")]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias(distinct_alias))
    return df.groupBy(key).agg(*aggs).where(F.col("clean_rows") >= 2)


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customers whose clean rows disagree on tier, signup date or country, with all distinct values."""
    lists = {"tiers": "customer_tier", "signup_dates": "signup_date", "countries": "country"}
    values = [F.sort_array(F.collect_set(column)).alias(name) for name, column in lists.items()]
    several = [F.size(name) > F.lit(1) for name in lists]
    return customers.groupBy("customer_id").agg(*values).where(several[0] | several[1] | several[2])
