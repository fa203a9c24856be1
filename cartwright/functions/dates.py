"""Date text normalisation.

Raw dates arrive as ``yyyy-MM-dd`` or day-first ``dd/MM/yyyy`` text.  A text
becomes a date only when the *whole* text has one of those shapes (four-digit
year, two-digit month and day) and names a real calendar day; anything else,
including padding, time suffixes, other separators and two-digit years, is
NULL.  The shape check is a regular expression on ASCII digits, so the
parser never has to be lenient and results do not depend on parser policy
or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes accepted as dates, tried in this order.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """DateType value of a raw date text, or NULL when it is not a valid date."""
    t = _col(text)
    iso = F.when(t.rlike(ISO_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))
    day_first = F.when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, day_first)


def normalize_date(text: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text of a raw date text, or NULL."""
    return parse_date(text).cast("string")


def iso_to_date(iso_text: Column | str) -> Column:
    """DateType of an already normalised ISO text (NULL stays NULL)."""
    return F.try_to_date(_col(iso_text), "yyyy-MM-dd")


def year_month(iso_text: Column | str) -> Column:
    """``yyyy-MM`` text of a normalised ISO date text, NULL when it is NULL."""
    return F.substring(_col(iso_text), 1, 7)
