"""Date expressions: mixed-order date text, file-name dates, weekly anchors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casaflow.functions.text import trim_edges

_SEP = "[-/._]"
YMD_PATTERN = rf"^([0-9]{{4}}){_SEP}([0-9]{{1,2}}){_SEP}([0-9]{{1,2}})$"
DMY_PATTERN = rf"^([0-9]{{1,2}}){_SEP}([0-9]{{1,2}}){_SEP}([0-9]{{4}})$"
FILE_DATE_PATTERN = r"([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})"


def _to_date(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def parse_mixed_date(c: Column) -> Column:
    """Trimmed date text read as year-month-day, else day-month-year.

    Fields are separated by ``-``, ``/``, ``.`` or ``_``; impossible dates such
    as ``31/02/2020`` give null.
    """
    t = trim_edges(c)
    ymd = F.when(
        t.rlike(YMD_PATTERN),
        _to_date(F.regexp_extract(t, YMD_PATTERN, 1), F.regexp_extract(t, YMD_PATTERN, 2),
                 F.regexp_extract(t, YMD_PATTERN, 3)),
    )
    dmy = F.when(
        t.rlike(DMY_PATTERN),
        _to_date(F.regexp_extract(t, DMY_PATTERN, 3), F.regexp_extract(t, DMY_PATTERN, 2),
                 F.regexp_extract(t, DMY_PATTERN, 1)),
    )
    return F.coalesce(ymd, dmy)


def file_date_from_name(name: Column) -> Column:
    """The date written in a snapshot file name as yyyy_mm_dd or yyyy-mm-dd."""
    return F.when(
        name.rlike(FILE_DATE_PATTERN),
        _to_date(F.regexp_extract(name, FILE_DATE_PATTERN, 1), F.regexp_extract(name, FILE_DATE_PATTERN, 2),
                 F.regexp_extract(name, FILE_DATE_PATTERN, 3)),
    )


def latest_weekday_on_or_before(as_of: dt.date | str, weekday: int = 1) -> dt.date:
    """The latest given weekday (Monday=0, so Tuesday=1) on or before ``as_of``.

    Computed once on the driver so the date reaches the scan as a literal and
    prunes partitions.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=(as_of.weekday() - weekday) % 7)
