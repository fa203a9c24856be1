"""Column expressions shared by the operators: dates, money and CSV fields."""

from cartwright.functions.csv_fields import field, is_bad_number, split_fields, to_number
from cartwright.functions.dates import iso_to_date, normalize_date, parse_date, year_month
from cartwright.functions.money import exact, exact_sum, net_amount, to_double

__all__ = [
    "exact",
    "exact_sum",
    "field",
    "is_bad_number",
    "iso_to_date",
    "net_amount",
    "normalize_date",
    "parse_date",
    "split_fields",
    "to_double",
    "to_number",
    "year_month",
]
