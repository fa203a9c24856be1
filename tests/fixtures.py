"""A hand-sized set of source tables with one case per cleaning and join rule.

All rows are made up for the tests.  ``write_tables`` stores them as
``<name>.parquet`` under a folder, the layout the reports read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartwright.tables import CUSTOMERS, ORDER_FEED, ORDER_ITEMS, ORDERS, RETURNS

ORDERS_ROWS = [
    ("O1", "C1", "2023-01-01", "done", 100.0, 10.0),
    ("O1", "C1", "2023-01-01", "done", 100.0, 10.0),  # exact copy
    ("O2", "C1", "08/01/2023", "cancelled", 200.0, 0.0),  # day-first date
    ("O3", "C1", "2023-01-09", "done", -50.0, 0.0),  # negative total
    ("O4", "C2", "31/02/2023", "done", None, 5.0),  # impossible date, NULL total
    ("O5", None, "2023-01-02", "done", 70.0, 0.0),  # NULL customer
    ("O6", "C9", "2023-01-03", "done", 80.0, 0.0),  # unknown customer
    ("O7", "C3", "2023-02-01", "done", 330.0, 0.0),
    ("O8", "C3", "2023-02-02", "done", None, 0.0),  # no lines
    (None, "C1", "2023-01-04", "done", 10.0, 0.0),  # rejected
]

ITEMS_ROWS = [
    ("I1", "O1", "P1", 1, 40.0, "books"),
    ("I2", "O1", "P2", 2, 30.0, "toys"),
    ("I3", "O2", "P1", 5, 40.0, "books"),
    ("I4", "O3", "P2", 1, 30.0, "toys"),
    ("I5", "O4", "P1", 1, 40.0, "books"),
    ("I6", "O5", "P1", 1, 40.0, "books"),  # order dropped in cleaning: orphan
    ("I7", "O6", "P1", 1, 40.0, "books"),  # unknown customer: neither orphan nor enriched
    ("I8", "O7", "P2", 11, 30.0, "toys"),
    ("I9", "O99", "P2", 1, 30.0, "toys"),  # order does not exist: orphan
]

CUSTOMERS_ROWS = [
    ("C1", "2020-05-01", "Peru", "Gold", "c1@example.com"),
    ("C2", "02/03/2021", "Peru", "SILVER", None),
    ("C3", "2019-12-31", "Peru", "gold", "c3@example.com"),
]

RETURNS_ROWS = [
    ("R1", "O1", "2023-01-10", "defective", 95.0),
    ("R2", "O2", "20/01/2023", "wrong_item", None),
    ("R3", "O7", "2023-02-10", "defective", 190.0),
    ("R4", "O98", "2023-03-01", "defective", 5.0),  # unknown order
]

HEADER = "order_id,customer_id,order_date,status,total_amount,discount_pct"


def feed_rows(arrivals: dict[str, str], files: dict[str, list[str]]):
    """Feed rows for files given as ``{file: [data lines]}`` with a header each."""
    import datetime as dt

    rows = []
    for name, lines in files.items():
        at = dt.datetime.fromisoformat(arrivals[name])
        for i, line in enumerate([HEADER] + lines, start=1):
            rows.append((name, at, i, line))
    return rows


def write_tables(spark: SparkSession, folder: str, feed=None) -> str:
    spark.createDataFrame(ORDERS_ROWS, ORDERS.schema).write.parquet(f"{folder}/{ORDERS.name}.parquet")
    spark.createDataFrame(ITEMS_ROWS, ORDER_ITEMS.schema).write.parquet(f"{folder}/{ORDER_ITEMS.name}.parquet")
    spark.createDataFrame(CUSTOMERS_ROWS, CUSTOMERS.schema).write.parquet(f"{folder}/{CUSTOMERS.name}.parquet")
    spark.createDataFrame(RETURNS_ROWS, RETURNS.schema).write.parquet(f"{folder}/{RETURNS.name}.parquet")
    spark.createDataFrame(feed or [], ORDER_FEED.schema).write.parquet(f"{folder}/{ORDER_FEED.name}.parquet")
    return folder
