"""Lenient number reading for values stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casaflow.functions.text import trim_edges

# A plain decimal number, optionally signed, with an optional exponent
# (``1e+05``). Decimal commas such as ``64,5`` and words are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN, INT_MAX = -2147483648, 2147483647


def number_or_null(trimmed: Column) -> Column:
    """Already-trimmed text as a double when it is written as a plain number."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def finite_or_null(d: Column) -> Column:
    """``d`` unless it is NaN or infinite."""
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def whole_int_or_null(d: Column) -> Column:
    """``d`` as an int when it is a whole number within INT range."""
    return F.when(d.between(INT_MIN, INT_MAX), F.when(d == F.floor(d), d.cast("int")))


def read_double(c: Column) -> Column:
    """The trimmed text as a finite double, else null."""
    return finite_or_null(number_or_null(trim_edges(c)))


def read_int(c: Column) -> Column:
    """The trimmed text as an int when it is a whole number in INT range."""
    return whole_int_or_null(read_double(c))
