"""Text expressions: trimming, missing markers, digit runs, offer IDs."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: space, tab, CR and LF.
EDGE_WHITESPACE = " \t\r\n"

# Text that stands for a missing value once the edges are trimmed.
MISSING_MARKERS = ("", "NA")

# An offer ID: X followed by upper-case letters or digits.
OFFER_ID_PATTERN = r"X[A-Z0-9]+"


def trim_edges(c: Column) -> Column:
    """Strip space, tab, CR and LF from both ends; inner text is kept."""
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def missing_to_null(c: Column) -> Column:
    """The value unchanged, or null when it trims to empty text or ``NA``."""
    t = trim_edges(c)
    return F.when(t.isNull() | t.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def first_number(c: Column, dtype: str = "int") -> Column:
    """The first run of ASCII digits, cast to ``dtype``; null when none."""
    return F.regexp_substr(c, F.lit("[0-9]+")).try_cast(dtype)


def first_digit(c: Column) -> Column:
    """The first single ASCII digit anywhere in the text, as an int."""
    return F.regexp_substr(c, F.lit("[0-9]")).try_cast("int")


def all_numbers(c: Column) -> Column:
    """Every run of ASCII digits in order, as an array of ints."""
    runs = F.regexp_extract_all(c, F.lit("([0-9]+)"), 1)
    return F.transform(runs, lambda x: x.try_cast("int"))


def contains_any(c: Column, words) -> Column:
    """True when ``c`` contains one of ``words`` as a substring (null for null)."""
    return reduce(lambda a, b: a | b, [c.contains(w) for w in words])


def id_match_count(url: Column) -> Column:
    """Number of non-overlapping offer-ID matches in a URL."""
    return F.size(F.regexp_extract_all(url, F.lit(OFFER_ID_PATTERN), 0))


def id_from_url(url: Column) -> Column:
    """The offer ID inside a URL, null unless exactly one ID occurs."""
    matches = F.regexp_extract_all(url, F.lit(OFFER_ID_PATTERN), 0)
    return F.when(F.size(matches) == 1, F.get(matches, 0))


def split_part_or_null(c: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on the literal ``sep``; null when absent."""
    return F.get(F.split(c, re.escape(sep)), index)
