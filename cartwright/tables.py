"""Declarations of the source tables: schema, reject key and cleaning rules.

Every table is read under its declared schema (never inferred).  A row whose
first column is NULL is rejected at load time.  The cleaning step uses the
remaining fields of the declaration: which text columns hold dates to
normalise, which are case-folded, and which keys must be present.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    BooleanType,
)


@dataclass(frozen=True)
class TableSpec:
    """What the loader and the cleaner need to know about one source table."""

    name: str
    schema: StructType
    date_columns: tuple[str, ...] = ()
    folded_columns: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The first column; a NULL here rejects the row."""
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_date", StringType()),
        ("status", StringType()),
        ("total_amount", DoubleType()),
        ("discount_pct", DoubleType()),
    ),
    date_columns=("order_date",),
    required_columns=("order_id", "customer_id"),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(
        ("item_id", StringType()),
        ("order_id", StringType()),
        ("product_id", StringType()),
        ("quantity", IntegerType()),
        ("unit_price", DoubleType()),
        ("category", StringType()),
    ),
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(
        ("customer_id", StringType()),
        ("signup_date", StringType()),
        ("country", StringType()),
        ("customer_tier", StringType()),
        ("email", StringType()),
    ),
    date_columns=("signup_date",),
    folded_columns=("customer_tier",),
)

RETURNS = TableSpec(
    name="order_returns",
    schema=_schema(
        ("return_id", StringType()),
        ("order_id", StringType()),
        ("return_date", StringType()),
        ("reason", StringType()),
        ("refund_amount", DoubleType()),
    ),
    date_columns=("return_date",),
)

ORDER_FEED = TableSpec(
    name="order_feed",
    schema=_schema(
        ("file_name", StringType()),
        ("arrived_at", TimestampType()),
        ("line_number", IntegerType()),
        ("line", StringType()),
    ),
)

EVENTS = TableSpec(
    name="events",
    schema=_schema(
        ("event_id", LongType()),
        ("ts", TimestampType()),
        ("user_id", LongType()),
        ("event_type", StringType()),
        ("value", DoubleType()),
        ("props", StringType()),
    ),
)

# The four tables of the batch job, in the order the job reports them.
SOURCE_TABLES: tuple[TableSpec, ...] = (ORDERS, ORDER_ITEMS, CUSTOMERS, RETURNS)

# Header line every landed order file starts with.
FEED_HEADER = "order_id,customer_id,order_date,status,total_amount,discount_pct"

# Columns of a clean order row, in output order.
CLEAN_ORDER_COLUMNS = ORDERS.columns + ["is_negative_amount"]
CLEAN_ORDER_SCHEMA = StructType(list(ORDERS.schema.fields) + [StructField("is_negative_amount", BooleanType(), True)])

# Landed-line version kept with each merged order row: later arrival, then
# later line, then greater file name wins; NULL for rows that did not land.
VERSION_COLUMNS = ["arrived_at", "line_number", "file_name"]
VERSIONED_ORDER_SCHEMA = StructType(
    list(CLEAN_ORDER_SCHEMA.fields)
    + [
        StructField("arrived_at", TimestampType(), True),
        StructField("line_number", IntegerType(), True),
        StructField("file_name", StringType(), True),
    ]
)
