"""Column expressions shared by all jobs. Each takes and returns Columns."""

from casaflow.functions.text import (
    EDGE_WHITESPACE,
    all_numbers,
    contains_any,
    first_digit,
    first_number,
    id_from_url,
    id_match_count,
    missing_to_null,
    trim_edges,
)
from casaflow.functions.numbers import read_double, read_int
from casaflow.functions.dates import file_date_from_name, latest_weekday_on_or_before, parse_mixed_date
from casaflow.functions.money import scaled_usd_price, total_with_vat, vat_flag

__all__ = [
    "EDGE_WHITESPACE",
    "all_numbers",
    "contains_any",
    "file_date_from_name",
    "first_digit",
    "first_number",
    "id_from_url",
    "id_match_count",
    "latest_weekday_on_or_before",
    "missing_to_null",
    "parse_mixed_date",
    "read_double",
    "read_int",
    "scaled_usd_price",
    "total_with_vat",
    "trim_edges",
    "vat_flag",
]
