"""Field splitting and number checks for raw CSV lines, as column expressions.

Landed order files are kept line by line, so parsing happens on a text
column with built-in functions rather than through the CSV reader: that way
the number of fields on each line is visible (the CSV reader pads or drops
fields silently), and the raw line stays next to its parsed values.

Rules:

* a line splits at commas that are outside double quotes;
* a field wrapped in double quotes loses those enclosing quotes;
* a missing or empty field is NULL, other text is kept as written;
* a numeric field is a number only when it is an optional minus sign and
  digits, optionally followed by a point and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# With a comma put in front of the line, every field is a comma followed by
# plain characters and double-quoted stretches, in any mix.  One left to right
# scan, linear in the line length.
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?)*+)'
NUMBER_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """ARRAY<STRING> of a line's raw fields, quotes still on (see :func:`field`)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD_AFTER_COMMA), 1)


def field(fields: Column | str, position: int) -> Column:
    """Text of the 1-based field ``position``, enclosing quotes removed; NULL when missing or empty."""
    raw = F.try_element_at(_col(fields), F.lit(position))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= F.lit(2))
    value = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - F.lit(2))).otherwise(raw)
    return F.when(value != F.lit(""), value)


def is_number(text: Column | str) -> Column:
    return _col(text).rlike(NUMBER_SHAPE)


def to_number(text: Column | str) -> Column:
    """DOUBLE of a numeric text under the number rule, else NULL."""
    t = _col(text)
    return F.when(is_number(t), t.try_cast("double"))


def is_bad_number(text: Column | str) -> Column:
    """True when the text is present, non-empty and not a number."""
    t = _col(text)
    return F.coalesce(t.isNotNull() & ~is_number(t), F.lit(False))
