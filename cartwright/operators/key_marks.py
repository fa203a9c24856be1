"""Split rows by a set of keys without shuffling them.

The keys are marked in a bitmap of fixed size, which is small enough to send to
every task however many keys there are.  Two keys may share a mark, so the
*marked* rows are those of the given keys and a few others.  The *unmarked*
rows are exactly the remaining ones: each row is in one of the two halves, and
all rows of a key are in the same half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB of bits: with 12 million keys, one other key in eleven shares a mark.
MARKS = 1 << 27


def _mark(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(MARKS))


def mark_keys(keys: DataFrame, column: str) -> DataFrame:
    """The bitmap of the values of ``column``, in at most 4,097 rows."""
    mark = _mark(column)
    return keys.groupBy(F.bitmap_bucket_number(mark).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("_bits")
    )


def _join(rows: DataFrame, marks: DataFrame, column: str, how: str) -> DataFrame:
    mark = _mark(column)
    position = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, position % 8) == F.lit(1)
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(mark) == F.col("_bucket")) & is_set, how)


def marked(rows: DataFrame, marks: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` has a mark: all rows of the marked keys, and a few others."""
    return _join(rows, marks, column, "left_semi")


def unmarked(rows: DataFrame, marks: DataFrame, column: str) -> DataFrame:
    """The rows that :func:`marked` leaves out."""
    return _join(rows, marks, column, "left_anti")
