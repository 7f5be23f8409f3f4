"""Typed snapshot histories from the raw weekly snapshot rows.

Snapshot files were written by three generations of the crawler with
different headers. The raw rows hold every value as text, with the columns of
the other generations null. The loaders here bind columns by name (old
headers through an alias map), read missing markers as null, parse numbers and
dates leniently and keep one output row per input row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.functions import missing_to_null, parse_mixed_date, read_double, read_int, trim_edges
from casaflow.functions.numbers import finite_or_null, number_or_null, whole_int_or_null

APARTMENT_FILE_PATTERN = r"^apartments_[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}\.csv$"
HOUSE_FILE_PATTERN = r"^houses_[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}\.csv$"

# Typed columns of the apartment history, in snapshot order.
APARTMENT_COLUMNS = [
    ("id", "string"), ("title", "string"), ("snapshot_date", "date"),
    ("compartments", "string"), ("comfort", "string"),
    ("floor", "int"), ("bathrooms", "int"), ("kitchens", "int"), ("rooms", "int"),
    ("built_area", "double"), ("usable_area", "double"), ("total_usable_area", "double"),
    ("construction_year", "int"), ("balconies", "int"), ("garages", "int"), ("parking_spots", "int"),
    ("height_code", "string"), ("structure", "string"), ("type", "string"),
    ("price", "double"), ("vat", "string"), ("website", "string"),
    ("total_price", "double"), ("latitude", "double"), ("longitude", "double"),
    ("source_file", "string"),
]

# Typed columns of the house history, in snapshot order.
HOUSE_COLUMNS = [
    ("id", "string"), ("title", "string"), ("snapshot_date", "date"),
    ("bathrooms", "int"), ("balconies", "int"), ("kitchens", "int"), ("rooms", "int"), ("terraces", "int"),
    ("footprint_area", "double"), ("developed_area", "double"), ("terraces_area", "double"),
    ("usable_area", "double"), ("construction_year", "int"),
    ("street_front", "string"), ("roof_cover", "string"),
    ("fronts", "int"), ("garages", "int"), ("parking_spots", "int"),
    ("height_code", "string"), ("structure", "string"), ("land_area", "string"),
    ("price", "double"), ("vat", "string"), ("website", "string"),
    ("total_price", "double"), ("latitude", "double"), ("longitude", "double"),
    ("type", "string"), ("source_file", "string"),
]

# Older header names, per history column: the first present value wins.
APARTMENT_ALIASES = {
    "construction_year": ["construction_year", "an_constructie"],
    "parking_spots": ["parking_spots", "parking_places"],
}

APARTMENT_NUMERIC = [c for c, t in APARTMENT_COLUMNS if t in ("int", "double")]
APARTMENT_TEXT = [c for c, t in APARTMENT_COLUMNS if t == "string" and c != "source_file"]


def _raw_value(present_columns, name: str, aliases: dict) -> Column:
    sources = aliases.get(name, [name])
    present = [s for s in sources if s in present_columns]
    return F.coalesce(*[missing_to_null(F.col(s)) for s in present]) if present else F.lit(None).cast("string")


def typed_value(text: Column, dtype: str) -> Column:
    """Read one text value by the history's rules for ``dtype``."""
    if dtype == "int":
        return read_int(text)
    if dtype == "double":
        return read_double(text)
    if dtype == "date":
        return parse_mixed_date(text)
    return missing_to_null(text)


def aligned_text(raw: DataFrame, columns=APARTMENT_COLUMNS, aliases=APARTMENT_ALIASES) -> DataFrame:
    """Raw rows with old header names folded in and missing markers as null; all text."""
    exprs = []
    for name, _ in columns:
        if name == "snapshot_date":
            exprs.append(F.col("date_text"))
        elif name == "source_file":
            exprs.append(F.col("source_file"))
        else:
            exprs.append(_raw_value(raw.columns, name, aliases).alias(name))
    return raw.select(*exprs, *[c for c in ("loaded_at",) if c in raw.columns])


def _typed(raw: DataFrame, columns, aliases, keep_loaded_at: bool, with_quality: bool = False) -> DataFrame:
    """Typed columns, built in a few projections.

    The rules for missing markers and numbers are applied to arrays of values, not column by column. Written out for
    each of 26 columns, they make a generated method so long that the JVM interprets it instead of compiling it.

    With ``with_quality`` the same pass adds ``bad_column`` and ``bad_value``:
    the first value (date text first, then numeric columns in order) that is
    present but unreadable, and its raw text. A column ``raw_file``, which names the stored file
    that a row came from, is handed on.
    """
    extra = ["loaded_at"] if keep_loaded_at or with_quality else []
    extra += [c for c in ("raw_file",) if c in raw.columns]
    steps = _typing_steps(tuple(raw.columns), tuple(columns), tuple((k, tuple(v)) for k, v in aliases.items()), tuple(extra), with_quality)
    for step in steps:
        raw = raw.select(*step)
    return raw


@lru_cache(maxsize=32)
def _typing_steps(present: tuple, columns: tuple, aliases: tuple, extra: tuple, with_quality: bool) -> list[list]:
    """The projections of ``_typed``. Building hundreds of expressions takes longer than reading a small file."""
    numeric = [n for n, t in columns if t in ("int", "double")]
    whole = [n for n, t in columns if t == "int"]
    texts = [n for n, t in columns if n not in ("snapshot_date", "source_file")]
    sources = {n: [c for c in dict(aliases).get(n, [n]) if c in present] for n in texts}
    raw = [c for n in texts for c in sources[n]]
    given = F.transform(F.array(*[F.col(c).cast("string") for c in raw]), missing_to_null).alias("_given")
    text = [given, "date_text", "source_file", *extra]

    def first_given(name: str) -> Column:
        found = [F.get("_given", F.lit(raw.index(c))) for c in sources[name]]
        return F.coalesce(*found) if found else F.lit(None).cast("string")

    strings = [first_given(n).alias(n) for n in texts if n not in numeric]
    carry = [*[first_given(n).alias(f"_t_{n}") for n in numeric], F.col("date_text")] if with_quality else []
    doubles = F.array(*[first_given(n) for n in numeric])
    for step in (trim_edges, number_or_null, finite_or_null):  # one at a time, as each uses its input more than once
        doubles = F.transform(doubles, step)
    parsed = [*strings, doubles.alias("_doubles"), parse_mixed_date(F.col("date_text")).alias("snapshot_date"), "source_file", *extra, *carry]
    integers = F.transform(F.array(*[F.get("_doubles", F.lit(numeric.index(n))) for n in whole]), whole_int_or_null)
    rounded = ["*", integers.alias("_integers")]
    exprs = []
    for name, dtype in columns:
        if dtype == "int":
            exprs.append(F.get("_integers", F.lit(whole.index(name))).alias(name))
        elif dtype == "double":
            exprs.append(F.get("_doubles", F.lit(numeric.index(name))).alias(name))
        else:
            exprs.append(F.col(name))
    if not with_quality:
        return [text, parsed, rounded, [*exprs, *extra]]
    typed = [*exprs, *extra, *[f"_t_{n}" for n in numeric], "date_text"]
    checks = [F.struct(F.lit("date_text").alias("column"), F.col("date_text").alias("value"),
                       F.col("snapshot_date").isNull().alias("bad"))]
    checks += [F.struct(F.lit(n).alias("column"), F.col(f"_t_{n}").alias("value"),
                        (F.col(f"_t_{n}").isNotNull() & F.col(n).isNull()).alias("bad")) for n in numeric]
    first_bad = F.get(F.filter(F.array(*checks), lambda x: x["bad"]), 0)
    names = [n for n, _ in columns]
    return [text, parsed, rounded, typed, [*names, *extra, first_bad.alias("_bad")],
            [*names, *extra, F.col("_bad.column").alias("bad_column"), F.col("_bad.value").alias("bad_value")]]


def apartment_history(raw: DataFrame, keep_loaded_at: bool = False, with_quality: bool = False) -> DataFrame:
    """The typed apartment history H from raw apartment snapshot rows.

    Rows of files that are not apartment snapshots are skipped. Every other
    input row gives exactly one output row; repeated rows stay. With
    ``with_quality`` the rows also carry ``loaded_at``, ``bad_column`` and
    ``bad_value`` (see ``_typed``).
    """
    rows = raw.where(F.col("source_file").rlike(APARTMENT_FILE_PATTERN))
    return _typed(rows, APARTMENT_COLUMNS, APARTMENT_ALIASES, keep_loaded_at, with_quality)


def house_history(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """The typed house history from raw house snapshot rows."""
    rows = raw.where(F.col("source_file").rlike(HOUSE_FILE_PATTERN))
    return _typed(rows, HOUSE_COLUMNS, {}, keep_loaded_at)


# ---------------------------------------------------------------------------
# DuckDB statements for the typed histories, used by the tests
# as an independent statement of the same rules. Each constant is the body of
# a common table expression over the raw table of the same name.

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_NUM_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_YMD_RE = r"'([0-9]{4})[-/._]([0-9]{1,2})[-/._]([0-9]{1,2})'"
_DMY_RE = r"'([0-9]{1,2})[-/._]([0-9]{1,2})[-/._]([0-9]{4})'"


def _sql_missing(x: str) -> str:
    return f"(CASE WHEN trim({x}, {_WS}) IS NULL OR trim({x}, {_WS}) IN ('', 'NA') THEN NULL ELSE {x} END)"


def _sql_double(x: str) -> str:
    t = f"trim({x}, {_WS})"
    d = f"(CASE WHEN regexp_full_match({t}, {_NUM_RE}) THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def _sql_int(x: str) -> str:
    d = _sql_double(x)
    return f"(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 AND {d} = floor({d}) THEN CAST({d} AS INTEGER) END)"


def sql_mixed_date(x: str) -> str:
    """DuckDB expression reading date text in either field order."""
    t = f"trim({x}, {_WS})"
    ymd = (f"CASE WHEN regexp_full_match({t}, {_YMD_RE}) THEN try(make_date("
           f"CAST(regexp_extract({t}, {_YMD_RE}, 1) AS INTEGER), CAST(regexp_extract({t}, {_YMD_RE}, 2) AS INTEGER), "
           f"CAST(regexp_extract({t}, {_YMD_RE}, 3) AS INTEGER))) END")
    dmy = (f"CASE WHEN regexp_full_match({t}, {_DMY_RE}) THEN try(make_date("
           f"CAST(regexp_extract({t}, {_DMY_RE}, 3) AS INTEGER), CAST(regexp_extract({t}, {_DMY_RE}, 2) AS INTEGER), "
           f"CAST(regexp_extract({t}, {_DMY_RE}, 1) AS INTEGER))) END")
    return f"coalesce({ymd}, {dmy})"


def _sql_history(table: str, columns, aliases, file_pattern: str) -> str:
    exprs = []
    for name, dtype in columns:
        if name == "snapshot_date":
            exprs.append(f"{sql_mixed_date('date_text')} AS snapshot_date")
            continue
        if name == "source_file":
            exprs.append("source_file")
            continue
        text = "coalesce(" + ", ".join(_sql_missing(s) for s in aliases.get(name, [name])) + ")"
        if dtype == "int":
            exprs.append(f"{_sql_int(text)} AS {name}")
        elif dtype == "double":
            exprs.append(f"{_sql_double(text)} AS {name}")
        else:
            exprs.append(f"{text} AS {name}")
    pattern = file_pattern.replace("\\.", "[.]")
    return f"SELECT {', '.join(exprs)}, loaded_at FROM {table} WHERE regexp_matches(source_file, '{pattern}')"


# Body of ``h``: the typed apartment history.
APARTMENT_HISTORY_SQL = _sql_history("apartment_snapshot_rows", APARTMENT_COLUMNS, APARTMENT_ALIASES,
                                     APARTMENT_FILE_PATTERN)
# Body of ``hh``: the typed house history.
HOUSE_HISTORY_SQL = _sql_history("house_snapshot_rows", HOUSE_COLUMNS, {}, HOUSE_FILE_PATTERN)

APARTMENT_COLUMN_NAMES = [c for c, _ in APARTMENT_COLUMNS]
HOUSE_COLUMN_NAMES = [c for c, _ in HOUSE_COLUMNS]
APARTMENT_COLUMN_LIST = ", ".join(c for c, _ in APARTMENT_COLUMNS)
HOUSE_COLUMN_LIST = ", ".join(c for c, _ in HOUSE_COLUMNS)


def with_history(sql: str) -> str:
    """Prefix a query with the ``h`` and ``hh`` common table expressions."""
    return f"WITH h AS ({APARTMENT_HISTORY_SQL}), hh AS ({HOUSE_HISTORY_SQL}) {sql}"


def sql_first_number(x: str, dtype: str = "INTEGER") -> str:
    """DuckDB expression: first run of ASCII digits of ``x`` as ``dtype``."""
    return f"TRY_CAST(nullif(regexp_extract({x}, '[0-9]+'), '') AS {dtype})"


def sql_trim(x: str) -> str:
    """DuckDB expression: ``x`` without space, tab, CR and LF at either end."""
    return f"trim({x}, {_WS})"


def sql_latest_weekday(as_of: str, weekday_sunday0: int = 2) -> str:
    """DuckDB expression: the latest given weekday (Sunday = 0) on or before ``as_of``."""
    d = f"DATE '{as_of}'"
    return f"({d} - CAST((dayofweek({d}) + 7 - {weekday_sunday0}) % 7 AS INTEGER))"


def sql_named(sql: str, columns) -> str:
    """Wrap a DuckDB query so its output columns carry ``columns``' names, in order."""
    names = ", ".join(f'"{c}"' for c in columns)
    return f"SELECT * FROM ({sql}) AS named_result({names})"
