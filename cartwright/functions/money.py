"""Money arithmetic.

Amounts are stored as doubles.  Per-row values (``net_amount``) stay doubles,
unrounded.  Sums are taken over an exact decimal image of each stored value
so that a total does not depend on the order in which partitions are added
up: equal totals compare equal, which keeps dense ranks and top-k tie-breaks
deterministic across runs, partition counts and cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal image used for summing money: 28 integer digits, 10 fractional.
EXACT = DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(total: Column | str = "total_amount", discount_pct: Column | str = "discount_pct") -> Column:
    """``total × (1 − discount_pct / 100)``; NULL when either input is NULL."""
    return _col(total) * (F.lit(1.0) - _col(discount_pct) / F.lit(100.0))


def exact(value: Column | str) -> Column:
    """Exact decimal image of a double amount (NULL for NULL or non-finite).

    An amount of 1e28 or more has none.  It raises an error, because leaving
    it out would make a total wrong without a sign.
    """
    v = _col(value)
    finite = F.abs(v.cast("double")) < F.lit(float("inf"))
    too_large = F.raise_error(F.concat(F.lit("amount too large for an exact sum: "), v.cast("string")))
    return F.coalesce(v.try_cast(EXACT), F.when(finite, too_large.cast(EXACT)))


def exact_sum(value: Column | str) -> Column:
    """Order-independent sum of a double amount, as an exact decimal.

    NULLs are skipped and an all-NULL group sums to NULL.
    """
    return F.sum(exact(value))


def to_double(value: Column | str) -> Column:
    return _col(value).cast("double")
