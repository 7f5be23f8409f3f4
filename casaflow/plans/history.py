"""Snapshot history jobs: loading, inventory, quarantine, dates, corrections."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import presets
from casaflow.functions import file_date_from_name, latest_weekday_on_or_before, missing_to_null, parse_mixed_date
from casaflow.operators.joins import skew_split_join
from casaflow.sources import snapshots as S
from casaflow.sources import store
from casaflow.sources.tables import read_table, write_partitions

APARTMENT_RAW = "apartment_snapshot_rows"
HOUSE_RAW = "house_snapshot_rows"


def apartment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed apartment history H: every apartment snapshot row, typed.

    Each raw file is parsed once and kept in the store (see
    ``sources.store``); jobs read the stored, date-partitioned copy.
    """
    return checked_history(spark, base_dir).select(*[c for c, _ in S.APARTMENT_COLUMNS])


def checked_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """H with ``loaded_at`` and the quarantine columns, from the one parsing pass kept in the store."""
    return store.stored(spark, f"{base_dir.rstrip('/')}/{APARTMENT_RAW}.parquet", "apartment_history",
                        lambda raw: S.apartment_history(raw, with_quality=True))


def house_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed house history: every house snapshot row, typed (stored like H)."""
    return store.stored(spark, f"{base_dir.rstrip('/')}/{HOUSE_RAW}.parquet", "house_history", S.house_history)


def write_history(history: DataFrame, path: str) -> None:
    """Store a history partitioned by snapshot_date; rewritten dates replace their partition."""
    write_partitions(history, path, "snapshot_date")


def snapshot_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per snapshot file: kind, date, header generation, counts and load times."""
    def describe(table: str, old_cols) -> DataFrame:
        raw = read_table(spark, base_dir, table)
        old = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in old_cols]) if old_cols else F.lit(False)
        return raw.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.coalesce(F.bool_or(old), F.lit(False)).alias("old_headers"),
            F.coalesce(F.bool_or(missing_to_null(F.col("website")).isNotNull()), F.lit(False)).alias("has_website"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        ).withColumn("table_name", F.lit(table))

    both = describe(APARTMENT_RAW, ["an_constructie", "parking_places"]).unionByName(describe(HOUSE_RAW, []))
    name = F.col("source_file")
    kind = F.when(name.startswith("apartments_"), "apartment").when(name.startswith("houses_"), "house")
    return both.select("table_name", "source_file", kind.alias("property_kind"),
                       file_date_from_name(name).alias("file_date"), "n_rows", "n_ids", "old_headers",
                       "has_website", "first_loaded", "last_loaded")


def quarantine_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartment rows with a present value that cannot be read as its type.

    The check runs in the same pass that parses the history, so quarantined
    rows cost nothing extra to find.
    """
    return checked_history(spark, base_dir).where(F.col("bad_column").isNotNull()).select(
        "source_file", "id", "loaded_at", "bad_column", "bad_value")


def parse_snapshot_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct date text of both snapshot tables with the date it reads as."""
    texts = (read_table(spark, base_dir, APARTMENT_RAW).select("date_text")
             .union(read_table(spark, base_dir, HOUSE_RAW).select("date_text")).distinct())
    return texts.select("date_text", parse_mixed_date(F.col("date_text")).alias("parsed"))


UNION_COLUMNS = ["id", "title", "snapshot_date", "bathrooms", "balconies", "kitchens", "rooms", "usable_area",
                 "construction_year", "garages", "parking_spots", "height_code", "structure", "type", "price", "vat",
                 "website", "total_price", "latitude", "longitude", "source_file"]


def union_property_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartment and house histories stacked by column name, tagged with their kind."""
    apt = apartment_history(spark, base_dir).select(F.lit("apartment").alias("property_kind"), *UNION_COLUMNS)
    house = house_history(spark, base_dir).select(F.lit("house").alias("property_kind"), *UNION_COLUMNS)
    return apt.unionByName(house)


def dedupe_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """H with rows equal in every column kept once (nulls compare equal)."""
    return apartment_history(spark, base_dir).distinct()


def latest_weekly_snapshot(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF) -> DataFrame:
    """H rows of the latest snapshot weekday on or before ``as_of``."""
    d = latest_weekday_on_or_before(as_of, presets.SNAPSHOT_WEEKDAY)
    return apartment_history(spark, base_dir).where(F.col("snapshot_date") == F.lit(d))


def snapshot_calendar(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF,
                      days: int = 8) -> DataFrame:
    """The ``days`` days ending on ``as_of``: weekday, file keys and H rows per day."""
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    counts = (apartment_history(spark, base_dir)
              .where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
              .groupBy(F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("n_rows")))
    return calendar.join(counts, "day", "left").select(
        "day", F.date_format("day", "EEEE").alias("weekday"), F.date_format("day", "yyyy_MM_dd").alias("file_key"),
        F.date_format("day", "yyyy-MM-dd").alias("iso_key"), F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
    )


CORRECTABLE = [(c, t) for c, t in S.APARTMENT_COLUMNS if c not in ("id", "snapshot_date", "source_file")]


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The latest note per (listing, column) for known columns, dropped when its value is null."""
    known = [c for c, _ in CORRECTABLE]
    latest = (corrections.where(F.col("column_name").isin(*known))
              .groupBy("listing_id", "column_name")
              .agg(F.max_by("value", F.struct("noted_at", "correction_id")).alias("value")))
    return latest.where(F.col("value").isNotNull())


def apply_corrections(h: DataFrame, corrections: DataFrame) -> DataFrame:
    """H with analysts' overrides applied to every row of the named listings.

    Corrections are pivoted to one row per listing (a handful of notes per
    listing) and joined to H: by broadcast when there are few, otherwise by a
    shuffle join with hot listings split out (``skew_split_join``).
    """
    latest = latest_corrections(corrections)
    wide = latest.groupBy("listing_id").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_c_{c}") for c, _ in CORRECTABLE])
    wide = wide.withColumnRenamed("listing_id", "id")
    if wide.limit(1_000_001).count() <= 1_000_000:
        joined = h.join(F.broadcast(wide), "id", "left")
    else:
        joined = skew_split_join(h, wide, "id")
    return joined.select(*[
        F.when(F.col(f"_c_{c}").isNotNull(), S.typed_value(F.col(f"_c_{c}"), t)).otherwise(F.col(c)).alias(c)
        if c in dict(CORRECTABLE) else F.col(c)
        for c, t in S.APARTMENT_COLUMNS
    ])


def apply_value_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """H with the latest analyst override of each (listing, column) applied."""
    return apply_corrections(apartment_history(spark, base_dir), read_table(spark, base_dir, "value_corrections"))


# --- DuckDB statements of the same results, used by the tests ---

_COLS = S.APARTMENT_COLUMN_LIST

LOAD_APARTMENT_HISTORY_SQL = S.with_history(f"SELECT {_COLS} FROM h")
LOAD_HOUSE_HISTORY_SQL = S.with_history(f"SELECT {S.HOUSE_COLUMN_LIST} FROM hh")
DEDUPE_SNAPSHOT_ROWS_SQL = S.with_history(f"SELECT DISTINCT {_COLS} FROM h")
LATEST_WEEKLY_SNAPSHOT_SQL = S.with_history(
    f"SELECT {_COLS} FROM h WHERE snapshot_date = {S.sql_latest_weekday(presets.DEFAULT_AS_OF)}")
SNAPSHOT_CALENDAR_SQL = S.with_history(f"""
SELECT day, strftime(day, '%A') AS weekday, strftime(day, '%Y_%m_%d') AS file_key,
       strftime(day, '%Y-%m-%d') AS iso_key,
       (SELECT count(*) FROM h WHERE h.snapshot_date = cal.day) AS n_rows
FROM (SELECT CAST(DATE '{presets.DEFAULT_AS_OF}' - 7 + CAST(i AS INTEGER) AS DATE) AS day
      FROM range(8) t(i)) cal""")
PARSE_SNAPSHOT_DATES_SQL = f"""
SELECT date_text, {S.sql_mixed_date('date_text')} AS parsed
FROM (SELECT date_text FROM apartment_snapshot_rows UNION SELECT date_text FROM house_snapshot_rows)"""
UNION_PROPERTY_HISTORIES_SQL = S.with_history(
    f"SELECT 'apartment' AS property_kind, {', '.join(UNION_COLUMNS)} FROM h "
    f"UNION ALL SELECT 'house', {', '.join(UNION_COLUMNS)} FROM hh")
_MISSING_WEBSITE = "(trim(website, ' ' || chr(9) || chr(13) || chr(10)) IS NULL OR " \
                   "trim(website, ' ' || chr(9) || chr(13) || chr(10)) IN ('', 'NA'))"
_FILE_DATE = ("try(make_date(CAST(regexp_extract(source_file, '([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})', 1) AS INTEGER), "
              "CAST(regexp_extract(source_file, '([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})', 2) AS INTEGER), "
              "CAST(regexp_extract(source_file, '([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})', 3) AS INTEGER)))")
SNAPSHOT_FILE_INVENTORY_SQL = f"""
SELECT table_name, source_file,
       CASE WHEN starts_with(source_file, 'apartments_') THEN 'apartment'
            WHEN starts_with(source_file, 'houses_') THEN 'house' END AS property_kind,
       CASE WHEN regexp_matches(source_file, '[0-9]{{4}}[-_][0-9]{{2}}[-_][0-9]{{2}}') THEN {_FILE_DATE} END AS file_date,
       n_rows, n_ids, old_headers, has_website, first_loaded, last_loaded
FROM (
  SELECT 'apartment_snapshot_rows' AS table_name, source_file, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
         coalesce(bool_or(an_constructie IS NOT NULL OR parking_places IS NOT NULL), false) AS old_headers,
         coalesce(bool_or(NOT {_MISSING_WEBSITE}), false) AS has_website,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM apartment_snapshot_rows GROUP BY source_file
  UNION ALL
  SELECT 'house_snapshot_rows', source_file, count(*), count(DISTINCT id), false,
         coalesce(bool_or(NOT {_MISSING_WEBSITE}), false), min(loaded_at), max(loaded_at)
  FROM house_snapshot_rows GROUP BY source_file)"""


def _quarantine_sql() -> str:
    checks = [("date_text", "date_text", f"({S.sql_mixed_date('date_text')}) IS NULL")]
    for name in S.APARTMENT_NUMERIC:
        dtype = dict(S.APARTMENT_COLUMNS)[name]
        text = "coalesce(" + ", ".join(S._sql_missing(a) for a in S.APARTMENT_ALIASES.get(name, [name])) + ")"
        typed = S._sql_int(text) if dtype == "int" else S._sql_double(text)
        checks.append((name, text, f"({text}) IS NOT NULL AND ({typed}) IS NULL"))
    col = "CASE " + " ".join(f"WHEN {cond} THEN '{n}'" for n, _, cond in checks) + " END"
    val = "CASE " + " ".join(f"WHEN {cond} THEN {t}" for n, t, cond in checks) + " END"
    pattern = S.APARTMENT_FILE_PATTERN.replace("\\.", "[.]")
    return (f"SELECT * FROM (SELECT source_file, id, loaded_at, {col} AS bad_column, {val} AS bad_value "
            f"FROM apartment_snapshot_rows WHERE regexp_matches(source_file, '{pattern}')) WHERE bad_column IS NOT NULL")


QUARANTINE_SNAPSHOT_ROWS_SQL = _quarantine_sql()


def _corrections_sql() -> str:
    exprs = []
    for c, t in S.APARTMENT_COLUMNS:
        if c in dict(CORRECTABLE):
            typed = {"int": S._sql_int, "double": S._sql_double}.get(t, S._sql_missing)(f"w.c_{c}")
            exprs.append(f"CASE WHEN w.c_{c} IS NOT NULL THEN {typed} ELSE h.{c} END AS {c}")
        else:
            exprs.append(f"h.{c}")
    pivots = ", ".join(f"max(CASE WHEN column_name = '{c}' THEN value END) AS c_{c}" for c, _ in CORRECTABLE)
    known = ", ".join(f"'{c}'" for c, _ in CORRECTABLE)
    return S.with_history(f"""
, l AS (
  SELECT listing_id, column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, column_name
                                 ORDER BY noted_at DESC, correction_id DESC) AS rn
    FROM value_corrections WHERE column_name IN ({known})) WHERE rn = 1 AND value IS NOT NULL),
w AS (SELECT listing_id, {pivots} FROM l GROUP BY listing_id)
SELECT {', '.join(exprs)} FROM h LEFT JOIN w ON h.id = w.listing_id""")


APPLY_VALUE_CORRECTIONS_SQL = _corrections_sql()

# Output columns named as the job names them.
LOAD_APARTMENT_HISTORY_SQL = S.sql_named(LOAD_APARTMENT_HISTORY_SQL, S.APARTMENT_COLUMN_NAMES)
LOAD_HOUSE_HISTORY_SQL = S.sql_named(LOAD_HOUSE_HISTORY_SQL, S.HOUSE_COLUMN_NAMES)
DEDUPE_SNAPSHOT_ROWS_SQL = S.sql_named(DEDUPE_SNAPSHOT_ROWS_SQL, S.APARTMENT_COLUMN_NAMES)
LATEST_WEEKLY_SNAPSHOT_SQL = S.sql_named(LATEST_WEEKLY_SNAPSHOT_SQL, S.APARTMENT_COLUMN_NAMES)
SNAPSHOT_CALENDAR_SQL = S.sql_named(SNAPSHOT_CALENDAR_SQL, ['day', 'weekday', 'file_key', 'iso_key', 'n_rows'])
PARSE_SNAPSHOT_DATES_SQL = S.sql_named(PARSE_SNAPSHOT_DATES_SQL, ['date_text', 'parsed'])
UNION_PROPERTY_HISTORIES_SQL = S.sql_named(UNION_PROPERTY_HISTORIES_SQL, [
    'property_kind', 'id', 'title', 'snapshot_date', 'bathrooms', 'balconies', 'kitchens', 'rooms', 'usable_area',
    'construction_year', 'garages', 'parking_spots', 'height_code', 'structure', 'type', 'price', 'vat',
    'website', 'total_price', 'latitude', 'longitude', 'source_file'
])
SNAPSHOT_FILE_INVENTORY_SQL = S.sql_named(SNAPSHOT_FILE_INVENTORY_SQL, [
    'table_name', 'source_file', 'property_kind', 'file_date', 'n_rows', 'n_ids', 'old_headers', 'has_website',
    'first_loaded', 'last_loaded'
])
QUARANTINE_SNAPSHOT_ROWS_SQL = S.sql_named(QUARANTINE_SNAPSHOT_ROWS_SQL, [
    'source_file', 'id', 'loaded_at', 'bad_column', 'bad_value'
])
APPLY_VALUE_CORRECTIONS_SQL = S.sql_named(APPLY_VALUE_CORRECTIONS_SQL, S.APARTMENT_COLUMN_NAMES)
