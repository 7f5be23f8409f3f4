"""Cleaning and profiling jobs over the apartment history H."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import presets
from casaflow.functions import all_numbers, first_number, trim_edges
from casaflow.operators import clean as C
from casaflow.operators import dedupe as D
from casaflow.operators import stats as ST
from casaflow.operators.joins import skew_split_join
from casaflow.operators.rank import number_rows
from casaflow.plans.history import apartment_history
from casaflow.session import scratch_path
from casaflow.sources import snapshots as S
from casaflow.sources.tables import write_tables

KEYS = ["id", "snapshot_date", "source_file"]
TEXT_COLUMNS = ["title", "compartments", "comfort", "height_code", "structure", "type", "vat", "website"]
Z_COLUMNS = ("total_price", "usable_area", "rooms")


def trim_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of H with space, tab, CR and LF stripped from both ends."""
    h = apartment_history(spark, base_dir)
    return C.trim_text_columns(h.select(*KEYS, *TEXT_COLUMNS), TEXT_COLUMNS)


def normalized_categories(h: DataFrame) -> DataFrame:
    return C.normalize_layout_comfort(h)


def normalize_layout_comfort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout and comfort trimmed, recoded, filled from each other and encoded as levels."""
    out = normalized_categories(apartment_history(spark, base_dir))
    return out.select(*KEYS, "compartments", "compartments_rank", "comfort", "comfort_rank")


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per layout level and per comfort level, missing values as their own group."""
    out = normalized_categories(apartment_history(spark, base_dir))
    return ST.category_counts(out, {"compartments": "compartments_rank", "comfort": "comfort_rank"})


def label_houses_by_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without type and year whose title is central become houses; none dropped."""
    out = C.label_houses_by_keywords(apartment_history(spark, base_dir))
    return out.select(*KEYS, "title", "type")


def classify_building_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building type filled by ordered rules, with the rule that decided it."""
    return C.classify_building_type(apartment_history(spark, base_dir)).select(*KEYS, "type", "type_rule")


def keyword_title_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose title names a central district, not semi-central ones."""
    return C.keyword_title_filter(apartment_history(spark, base_dir)).select("id", "snapshot_date", "title",
                                                                              "source_file")


def exclude_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose URL names none of the ruled-out localities; null URLs dropped."""
    return C.exclude_localities(apartment_history(spark, base_dir)).select("id", "snapshot_date", "website",
                                                                            "source_file")


def audit_rows(h: DataFrame, checks=presets.AUDIT_CHECKS) -> DataFrame:
    """One row per (row, failed check), numbered worst first within each check."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(col).cast("int").alias("value"), F.lit(bound).alias("bound"))
        for name, col, bound in checks
    ])
    failed = (h.select("id", "snapshot_date", "source_file", F.inline(entries))
              .where(F.col("value") > F.col("bound")).drop("bound"))
    order = [F.col("value").desc(), F.col("id").asc(), F.col("snapshot_date").asc_nulls_first(),
             F.col("source_file").asc()]
    numbered = number_rows(failed, order, group=["check"])
    return numbered.select("check", F.col("position").cast("int"), "id", "snapshot_date", "value", "source_file")


def outlier_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspicious rows per check (counts above 2, years after 2022), worst first."""
    return audit_rows(apartment_history(spark, base_dir))


def typed_clean(h: DataFrame) -> DataFrame:
    """The typed cleaning of H (see ``clean_typed_listings``)."""
    df = h.drop("website", "source_file")
    df = C.trim_text_columns(df, [c for c in C.string_columns(df)], empty_to_null=True)
    comp = C.recode(F.col("compartments"), presets.TYPED_LAYOUT_RECODE)
    comp_v, comp_r = C.encode_levels(comp, presets.TYPED_LAYOUT_LEVELS)
    df = df.withColumns({"compartments": comp_v, "compartments_rank": comp_r})
    comf_v, comf_r = C.encode_levels(F.col("comfort"), presets.COMFORT_LEVELS)
    df = df.withColumns({"comfort": comf_v, "comfort_rank": comf_r})
    df = C.with_height(df, "int")
    df = C.fill_constants(df, {"garages": 0, "parking_spots": 0})
    df = C.label_houses_by_keywords(df)
    return df.select(*TYPED_CLEAN_COLUMNS)


TYPED_CLEAN_COLUMNS = ["id", "title", "snapshot_date", "compartments", "compartments_rank", "comfort",
                       "comfort_rank", "floor", "bathrooms", "kitchens", "rooms", "built_area", "usable_area",
                       "total_usable_area", "construction_year", "balconies", "garages", "parking_spots", "height",
                       "structure", "type", "price", "vat", "total_price", "latitude", "longitude"]


def clean_typed_listings(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """H cleaned by type: trimmed text, encoded levels, numeric height, zero-filled parking, likely houses.

    ``cleaned`` and ``profile`` (rows and column types) are written below
    ``output_path``, or else below a new work folder.
    """
    cleaned = typed_clean(apartment_history(spark, base_dir))
    folder = output_path or scratch_path(spark, "typed-cleaning")
    stored = write_tables({"cleaned": cleaned}, folder)["cleaned"]
    write_tables({"profile": column_types(stored)}, folder)
    return stored


def column_types(df: DataFrame) -> DataFrame:
    return ST.table_profile(df).select("column_name", "position", "data_type", "n_rows")


def typed_cleaning_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and column types of the typed cleaning's result, one row per column."""
    return column_types(typed_clean(apartment_history(spark, base_dir)))


def bounded_clean(h: DataFrame) -> DataFrame:
    return C.filter_bounds_keep_null(h.drop("website"))


def clean_bounded_listings(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """H without implausible counts and years, missing values kept.

    The tables of ``bounded_cleaning_report`` are written below ``output_path``,
    or else below a new work folder.
    """
    return write_tables(bounded_cleaning_report(spark, base_dir), output_path or scratch_path(spark, "bounded-cleaning"))["cleaned"]


def bounded_cleaning_report(spark: SparkSession, base_dir: str) -> dict:
    """The reviewer's view of the bounded cleaning: summaries before and after, and audits."""
    h = apartment_history(spark, base_dir)
    cleaned = bounded_clean(h)
    return {
        "summary_before": ST.numeric_summary(h),
        "summary_after": ST.numeric_summary(cleaned),
        "audit": audit_rows(h),
        "cleaned": cleaned,
    }


STAT_CLEAN_COLUMNS = ["id", "title", "snapshot_date", "compartments", "compartments_rank", "comfort", "comfort_rank",
                      "floor", "bathrooms", "kitchens", "rooms", "built_area", "usable_area", "total_usable_area",
                      "construction_year", "balconies", "garages", "parking_spots", "height", "structure", "type",
                      "price", "vat", "total_price", "latitude", "longitude"]


def imputed(h: DataFrame) -> DataFrame:
    """Constant fills, then exact global medians (over all rows given)."""
    df = C.with_height(h, "double")
    df = C.fill_constants(df)
    return C.fill_medians(df, presets.MEDIAN_FILLS)


def statistical_clean(h: DataFrame) -> dict:
    """The statistical cleaning of H: hold-out, imputed rows, z-score filter, categories."""
    base = h.drop("website", "source_file")
    holdout = C.holdout_flag(base).where("holdout").drop("holdout")
    filled = imputed(base)
    modelling = filled.where(F.col("price").isNotNull() & F.col("latitude").isNotNull())
    numeric = ST.numeric_columns(modelling)
    kept = ST.zscore_filter(modelling, numeric)
    kept = C.trim_text_columns(kept, C.string_columns(kept))
    cleaned = C.normalize_layout_comfort(kept).select(*STAT_CLEAN_COLUMNS)
    return {"holdout": holdout, "cleaned": cleaned}


def clean_statistical_listings(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """H cleaned by statistics: hold-out set aside, imputed, z-score outliers dropped, categories cleaned.

    ``holdout``, ``cleaned`` and the tables of ``statistical_cleaning_report``
    are written below ``output_path``, or else below a new work folder.
    """
    folder = output_path or scratch_path(spark, "statistical-cleaning")
    cleaned = write_tables(statistical_clean(apartment_history(spark, base_dir)), folder)["cleaned"]
    write_tables(statistical_cleaning_report(cleaned), folder)
    return cleaned


def statistical_cleaning_report(cleaned: DataFrame) -> dict:
    """Category counts and the count of rows still missing comfort after the statistical cleaning."""
    return {
        "category_counts": ST.category_counts(cleaned, {"compartments": "compartments_rank",
                                                        "comfort": "comfort_rank"}),
        "missing_comfort": cleaned.agg(F.count_if(F.col("comfort").isNull()).alias("n")),
    }


def holdout_split(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Every H row flagged ``holdout`` when price or latitude is missing.

    The two halves are written to ``holdout`` and ``modelling`` below
    ``output_path``, or else below a new work folder.
    """
    flagged = C.holdout_flag(apartment_history(spark, base_dir))
    write_tables({"holdout": flagged.where("holdout").drop("holdout"), "modelling": flagged.where("NOT holdout").drop("holdout")},
                 output_path or scratch_path(spark, "holdout-split"))
    return flagged.select("id", "snapshot_date", "price", "latitude", "longitude", "source_file", "holdout")


def impute_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """H with constants for counts and exact global medians for areas, year and height."""
    out = imputed(apartment_history(spark, base_dir))
    return out.select("id", "snapshot_date", "floor", "bathrooms", "kitchens", "rooms", "built_area", "usable_area",
                      "total_usable_area", "construction_year", "balconies", "garages", "parking_spots", "height",
                      "source_file")


def zscore_outlier_filter(spark: SparkSession, base_dir: str, cols=Z_COLUMNS) -> DataFrame:
    """H rows within three sample standard deviations on each chosen column."""
    h = apartment_history(spark, base_dir).select("id", "snapshot_date", "total_price", "usable_area", "rooms",
                                                  "source_file")
    return ST.zscore_filter(h, list(cols))


def standardize_columns(spark: SparkSession, base_dir: str, cols=Z_COLUMNS) -> DataFrame:
    """Every H row with z-scores of the chosen columns."""
    h = apartment_history(spark, base_dir)
    return ST.standardize(h, list(cols)).select(*KEYS, *[f"z_{c}" for c in cols])


def iterative_outlier_removal(spark: SparkSession, base_dir: str, cols=Z_COLUMNS) -> DataFrame:
    """The three-sigma filter repeated until a pass drops nothing, with the pass count."""
    h = apartment_history(spark, base_dir).select("id", "snapshot_date", "total_price", "usable_area", "rooms",
                                                  "source_file")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    rows = h.where(complete)
    kept, passes = ST.iterative_zscore_filter(rows, list(cols))
    return kept.withColumn("pass_count", F.lit(passes).cast("int"))


def fill_text_mode(spark: SparkSession, base_dir: str, cols=("compartments", "comfort", "structure", "type")):
    """Missing text categories filled with each column's most frequent value."""
    h = apartment_history(spark, base_dir)
    return C.fill_modes(h, list(cols)).select(*KEYS, *cols)


HISTORY_COLUMNS = [c for c, _ in S.APARTMENT_COLUMNS]


def drop_sparse_rows(spark: SparkSession, base_dir: str, max_missing: float = 0.3) -> DataFrame:
    """H rows with at most 30% of their columns missing, with the missing count."""
    kept = C.drop_sparse_rows(apartment_history(spark, base_dir), max_missing, HISTORY_COLUMNS)
    return kept.select(*KEYS, F.col("n_missing").cast("int"))


def drop_sparse_columns(spark: SparkSession, base_dir: str, max_missing: float = 0.3,
                        output_path: str | None = None) -> DataFrame:
    """Per column, its null share after sparse rows are dropped and whether it is kept.

    The kept rows are written without the dropped columns to ``listings`` below
    ``output_path``, or else below a new work folder.
    """
    kept = C.drop_sparse_rows(apartment_history(spark, base_dir), max_missing, HISTORY_COLUMNS).drop("n_missing")
    report = C.sparse_column_report(kept, max_missing, HISTORY_COLUMNS)
    dropped = [r["column_name"] for r in report.collect() if not r["kept"]]
    if len(dropped) < len(HISTORY_COLUMNS):  # without rows, no column is kept
        write_tables({"listings": kept.drop(*dropped)}, output_path or scratch_path(spark, "dense-columns"))
    return report


def coordinates_from_other_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing coordinates filled from the position the listing carries most often.

    Positions are counted per (id, latitude, longitude) with map-side
    aggregation; the best per id is one aggregate row, joined back on id with
    hot ids (very many rows) handled by broadcast (``skew_split_join``).
    """
    h = apartment_history(spark, base_dir)
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    j = skew_split_join(h.select(*KEYS, "latitude", "longitude"), C.usual_positions(h), "id")
    fill = ~both & F.col("usual_latitude").isNotNull()
    return j.select(
        "id", "snapshot_date", "source_file",
        F.when(fill, F.col("usual_latitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(fill, F.col("usual_longitude")).otherwise(F.col("longitude")).alias("longitude"),
        fill.alias("filled"),
    )


def missing_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts and shares of every H column."""
    return ST.missing_value_counts(apartment_history(spark, base_dir))


NUMERIC_SUMMARY_COLUMNS = ["floor", "bathrooms", "kitchens", "rooms", "built_area", "usable_area",
                           "total_usable_area", "construction_year", "balconies", "garages", "parking_spots", "price",
                           "total_price", "latitude", "longitude"]


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, median, mean, max and null count of every numeric H column."""
    return ST.numeric_summary(apartment_history(spark, base_dir), NUMERIC_SUMMARY_COLUMNS)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, counts and smallest values of every H column."""
    return ST.table_profile(apartment_history(spark, base_dir))


def height_storeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct height code with its first number, all numbers and row count."""
    h = apartment_history(spark, base_dir).where(F.col("height_code").isNotNull())
    counts = h.groupBy("height_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("height_code", first_number(F.col("height_code")).alias("first_number"),
                         all_numbers(F.col("height_code")).alias("all_numbers"), "n_rows")


def verify_total_price(spark: SparkSession, base_dir: str, rate: float = 0.19) -> DataFrame:
    """Rows whose stored total price differs from price plus VAT where flagged."""
    h = apartment_history(spark, base_dir)
    vat = trim_edges(F.col("vat"))
    expected = F.when(vat == "TVA", F.col("price") + F.col("price") * rate).when(vat == "Fara TVA", F.col("price"))
    out = h.withColumn("expected_total", expected)
    e, t = F.col("expected_total"), F.col("total_price")
    bad = ~(e.isNull() & t.isNull()) & (e.isNull() | t.isNull() | (F.abs(e - t) > 0.01))
    return out.where(bad).select(*KEYS, "price", "vat", "total_price", "expected_total")


def listing_lookup(spark: SparkSession, base_dir: str, ids=presets.LOOKUP_IDS,
                   min_rooms: int = presets.LOOKUP_MIN_ROOMS) -> DataFrame:
    """Rows of the named listings with at least ``min_rooms`` rooms."""
    h = apartment_history(spark, base_dir)
    return h.where(F.col("id").isin(*ids) & (F.col("rooms") >= min_rooms)).select(
        "id", "snapshot_date", "rooms", "balconies", "total_price", "source_file")


def duplicate_listing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints (week, position, rooms, area, floor) shared by several ids."""
    return D.fingerprint_groups(apartment_history(spark, base_dir))


def duplicate_listing_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that refer to one property, linked transitively across weeks."""
    return D.duplicate_clusters(apartment_history(spark, base_dir))


# --- DuckDB statements of the same results, used by the tests ---

def _case(col: str, mapping: dict) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items()) + " END"


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _rank(col: str, levels) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{v}' THEN {i + 1}" for i, v in enumerate(levels)) + " END"


_TRIM_NULL = "nullif({t}, '')"


def _trim_null(x: str) -> str:
    return f"nullif({S.sql_trim(x)}, '')"


_CENTRAL = ("(" + " OR ".join(f"contains(lower(title), '{w}')" for w in presets.CENTRAL_DISTRICTS)
            + f") AND NOT contains(lower(title), '{presets.SEMICENTRAL}')")

_NORMALIZED_SQL = f"""
n0 AS (SELECT *, {_trim_null('compartments')} AS c0, {_trim_null('comfort')} AS f0 FROM h),
n1 AS (SELECT *, coalesce({_case('c0', presets.LAYOUT_RECODE)}, c0) AS c1 FROM n0),
n2 AS (SELECT *, coalesce(c1, {_case('f0', presets.LAYOUT_FROM_COMFORT)}) AS c2 FROM n1),
n3 AS (SELECT *, coalesce(f0, {_case('c2', presets.COMFORT_FROM_LAYOUT)}) AS f3 FROM n2),
norm AS (SELECT *, CASE WHEN c2 IN ({_in(presets.LAYOUT_LEVELS)}) THEN c2 END AS n_comp,
                {_rank('c2', presets.LAYOUT_LEVELS)} AS n_comp_rank,
                CASE WHEN f3 IN ({_in(presets.COMFORT_LEVELS)}) THEN f3 END AS n_comf,
                {_rank('f3', presets.COMFORT_LEVELS)} AS n_comf_rank FROM n3)"""

TRIM_TEXT_COLUMNS_SQL = S.with_history(
    "SELECT id, snapshot_date, source_file, " + ", ".join(f"{S.sql_trim(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM h")
NORMALIZE_LAYOUT_COMFORT_SQL = S.with_history(f""", {_NORMALIZED_SQL}
SELECT id, snapshot_date, source_file, n_comp, n_comp_rank, n_comf, n_comf_rank FROM norm""")
CATEGORY_COUNTS_SQL = S.with_history(f""", {_NORMALIZED_SQL}
SELECT 'compartments', n_comp, n_comp_rank, count(*) FROM norm GROUP BY 2, 3
UNION ALL SELECT 'comfort', n_comf, n_comf_rank, count(*) FROM norm GROUP BY 2, 3""")
LABEL_HOUSES_BY_KEYWORDS_SQL = S.with_history(f"""
SELECT id, snapshot_date, source_file, title,
       CASE WHEN type IS NULL AND construction_year IS NULL AND coalesce({_CENTRAL}, false)
            THEN '{presets.TYPE_HOUSE}' ELSE type END FROM h""")
CLASSIFY_BUILDING_TYPE_SQL = S.with_history(f"""
SELECT id, snapshot_date, source_file,
  CASE WHEN type IS NOT NULL THEN type WHEN construction_year > 1970 THEN '{presets.TYPE_BLOCK}'
       WHEN {_CENTRAL} THEN '{presets.TYPE_HOUSE}' WHEN contains(lower(title), 'bloc de apartamente')
       THEN '{presets.TYPE_BLOCK}' WHEN contains(lower(title), 'casa / vila') THEN '{presets.TYPE_HOUSE}'
       WHEN contains(lower(title), 'penthouse') THEN '{presets.TYPE_BLOCK}' END,
  CASE WHEN type IS NOT NULL THEN 'given' WHEN construction_year > 1970 THEN 'year' WHEN {_CENTRAL} THEN 'centre'
       WHEN contains(lower(title), 'bloc de apartamente') THEN 'title_block'
       WHEN contains(lower(title), 'casa / vila') THEN 'title_house'
       WHEN contains(lower(title), 'penthouse') THEN 'penthouse' END FROM h""")
KEYWORD_TITLE_FILTER_SQL = S.with_history(f"SELECT id, snapshot_date, title, source_file FROM h WHERE {_CENTRAL}")
EXCLUDE_LOCALITIES_SQL = S.with_history(
    "SELECT id, snapshot_date, website, source_file FROM h WHERE website IS NOT NULL AND NOT ("
    + " OR ".join(f"contains(website, '{w}')" for w in presets.EXCLUDED_LOCALITIES) + ")")
OUTLIER_AUDIT_SQL = S.with_history(", a AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", id, snapshot_date, {col} AS value, source_file FROM h WHERE {col} > {bound}"
    for name, col, bound in presets.AUDIT_CHECKS) + """)
SELECT "check", CAST(row_number() OVER (PARTITION BY "check" ORDER BY value DESC, id, snapshot_date NULLS FIRST,
       source_file) AS INTEGER), id, snapshot_date, value, source_file FROM a""")

_TYPED_TEXT = ["id", "title", "compartments", "comfort", "height_code", "structure", "type", "vat"]
CLEAN_TYPED_LISTINGS_SQL = S.with_history(f"""
, t AS (SELECT * REPLACE ({', '.join(f"{_trim_null(c)} AS {c}" for c in _TYPED_TEXT)}) FROM h),
t2 AS (SELECT *, coalesce({_case('compartments', presets.TYPED_LAYOUT_RECODE)}, compartments) AS c1 FROM t)
SELECT id, title, snapshot_date,
  CASE WHEN c1 IN ({_in(presets.TYPED_LAYOUT_LEVELS)}) THEN c1 END, {_rank('c1', presets.TYPED_LAYOUT_LEVELS)},
  CASE WHEN comfort IN ({_in(presets.COMFORT_LEVELS)}) THEN comfort END, {_rank('comfort', presets.COMFORT_LEVELS)},
  floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area, construction_year, balconies,
  coalesce(garages, 0), coalesce(parking_spots, 0), {S.sql_first_number('height_code')}, structure,
  CASE WHEN type IS NULL AND construction_year IS NULL AND coalesce({_CENTRAL}, false) THEN '{presets.TYPE_HOUSE}'
       ELSE type END, price, vat, total_price, latitude, longitude FROM t2""")

_BOUNDS = " AND ".join(f"({c} {op} {k} OR {c} IS NULL)" for c, op, k in presets.PLAUSIBILITY_BOUNDS)
CLEAN_BOUNDED_LISTINGS_SQL = S.with_history(
    f"SELECT {S.APARTMENT_COLUMN_LIST.replace('website, ', '')} FROM h WHERE {_BOUNDS}")
HOLDOUT_SPLIT_SQL = S.with_history(
    "SELECT id, snapshot_date, price, latitude, longitude, source_file, price IS NULL OR latitude IS NULL FROM h")

_MEDIANS = ", ".join(f"median({c}) AS m_{c}" for c in presets.MEDIAN_FILLS)
_IMPUTED_SQL = f"""
hi AS (SELECT *, CAST({S.sql_first_number('height_code')} AS DOUBLE) AS height FROM h),
med AS (SELECT {_MEDIANS} FROM hi),
imp AS (SELECT * EXCLUDE ({', '.join(f"m_{c}" for c in presets.MEDIAN_FILLS)}) FROM (SELECT * REPLACE (
  {', '.join(f"coalesce({c}, {v}) AS {c}" for c, v in presets.CONSTANT_FILLS.items())},
  {', '.join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in presets.MEDIAN_FILLS)})
  FROM hi, med))"""
IMPUTE_LISTINGS_SQL = S.with_history(f""", {_IMPUTED_SQL}
SELECT id, snapshot_date, floor, bathrooms, kitchens, rooms, built_area, usable_area, total_usable_area,
       construction_year, balconies, garages, parking_spots, height, source_file FROM imp""")


def _z_filter_sql(source: str, columns, require_all: bool) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in columns)
    conds = " AND ".join(
        f"(s_{c} IS NULL OR isnan(s_{c}) OR s_{c} = 0 OR coalesce(({c} - m_{c}) / s_{c} BETWEEN -3 AND 3, false))"
        for c in columns)
    return f"zs AS (SELECT {stats} FROM {source}), zk AS (SELECT {source}.* FROM {source}, zs WHERE {conds})"


ZSCORE_OUTLIER_FILTER_SQL = S.with_history(f""", zb AS (SELECT id, snapshot_date, total_price, usable_area, rooms,
source_file FROM h), {_z_filter_sql('zb', Z_COLUMNS, True)} SELECT * FROM zk""")
STANDARDIZE_COLUMNS_SQL = S.with_history(f"""
, zs AS (SELECT {', '.join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in Z_COLUMNS)} FROM h)
SELECT id, snapshot_date, source_file, {', '.join(
    f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN NULL ELSE ({c} - m_{c}) / s_{c} END" for c in Z_COLUMNS)}
FROM h, zs""")

_STAT_NUMERIC = ["floor", "bathrooms", "kitchens", "rooms", "built_area", "usable_area", "total_usable_area",
                 "construction_year", "balconies", "garages", "parking_spots", "price", "total_price", "latitude",
                 "longitude", "height"]
CLEAN_STATISTICAL_LISTINGS_SQL = S.with_history(f""", {_IMPUTED_SQL},
mo AS (SELECT * FROM imp WHERE price IS NOT NULL AND latitude IS NOT NULL),
{_z_filter_sql('mo', _STAT_NUMERIC, True)},
tr AS (SELECT * REPLACE ({', '.join(f"{S.sql_trim(c)} AS {c}" for c in ['id', 'title', 'height_code', 'structure', 'type', 'vat'])}) FROM zk),
h2 AS (SELECT * EXCLUDE (website) FROM tr), {_NORMALIZED_SQL.replace('FROM h)', 'FROM h2)')}
SELECT id, title, snapshot_date, n_comp, n_comp_rank, n_comf, n_comf_rank, floor, bathrooms, kitchens, rooms,
       built_area, usable_area, total_usable_area, construction_year, balconies, garages, parking_spots, height,
       structure, type, price, vat, total_price, latitude, longitude FROM norm""")

FILL_TEXT_MODE_SQL = S.with_history(", mo AS (SELECT " + ", ".join(
    f"(SELECT {c} FROM h WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS m_{c}"
    for c in ("compartments", "comfort", "structure", "type")) + ") SELECT id, snapshot_date, source_file, "
    + ", ".join(f"coalesce({c}, m_{c})" for c in ("compartments", "comfort", "structure", "type")) + " FROM h, mo")

_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in HISTORY_COLUMNS)
DROP_SPARSE_ROWS_SQL = S.with_history(
    f"SELECT id, snapshot_date, source_file, n FROM (SELECT *, {_NULLS} AS n FROM h) WHERE n / 26.0 <= 0.3")
DROP_SPARSE_COLUMNS_SQL = S.with_history(
    f", k AS (SELECT * FROM (SELECT *, {_NULLS} AS n FROM h) WHERE n / 26.0 <= 0.3) "
    + " UNION ALL ".join(
        f"SELECT '{c}', CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END, "
        f"coalesce(count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.3, false) FROM k" for c in HISTORY_COLUMNS))
COORDINATES_FROM_OTHER_WEEKS_SQL = S.with_history("""
, c AS (SELECT id, latitude, longitude, count(*) AS n FROM h WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        GROUP BY ALL),
b AS (SELECT id, latitude AS u_lat, longitude AS u_lon FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY n DESC, latitude, longitude) AS rn FROM c) WHERE rn = 1)
SELECT h.id, snapshot_date, source_file,
  CASE WHEN (latitude IS NULL OR longitude IS NULL) AND u_lat IS NOT NULL THEN u_lat ELSE latitude END,
  CASE WHEN (latitude IS NULL OR longitude IS NULL) AND u_lat IS NOT NULL THEN u_lon ELSE longitude END,
  (latitude IS NULL OR longitude IS NULL) AND u_lat IS NOT NULL FROM h LEFT JOIN b ON h.id = b.id""")
MISSING_VALUE_COUNTS_SQL = S.with_history(" UNION ALL ".join(
    f"SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END FROM h"
    for c in HISTORY_COLUMNS))
NUMERIC_SUMMARY_SQL = S.with_history(" UNION ALL ".join(
    f"SELECT '{c}', min({c})::DOUBLE, quantile_cont({c}::DOUBLE, 0.25), quantile_cont({c}::DOUBLE, 0.5), "
    f"avg({c})::DOUBLE, quantile_cont({c}::DOUBLE, 0.75), max({c})::DOUBLE, count(*) FILTER (WHERE {c} IS NULL) "
    f"FROM h" for c in NUMERIC_SUMMARY_COLUMNS))
HEIGHT_STOREYS_SQL = S.with_history(f"""
SELECT height_code, {S.sql_first_number('height_code')},
  list_transform(regexp_extract_all(height_code, '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)), count(*)
FROM h WHERE height_code IS NOT NULL GROUP BY height_code""")
VERIFY_TOTAL_PRICE_SQL = S.with_history(f"""
, e AS (SELECT *, CASE WHEN {S.sql_trim('vat')} = 'TVA' THEN price + price * 0.19
                       WHEN {S.sql_trim('vat')} = 'Fara TVA' THEN price END AS expected_total FROM h)
SELECT id, snapshot_date, source_file, price, vat, total_price, expected_total FROM e
WHERE NOT (expected_total IS NULL AND total_price IS NULL)
  AND (expected_total IS NULL OR total_price IS NULL OR abs(expected_total - total_price) > 0.01)""")
LISTING_LOOKUP_SQL = S.with_history(
    f"SELECT id, snapshot_date, rooms, balconies, total_price, source_file FROM h "
    f"WHERE id IN ({_in(presets.LOOKUP_IDS)}) AND rooms >= {presets.LOOKUP_MIN_ROOMS}")
DUPLICATE_LISTING_GROUPS_SQL = S.with_history("""
SELECT snapshot_date, latitude, longitude, rooms, usable_area, floor, count(DISTINCT id), list_sort(list(DISTINCT id))
FROM h WHERE snapshot_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND rooms IS NOT NULL
  AND usable_area IS NOT NULL AND floor IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2""")

# Output columns named as the job names them.
TRIM_TEXT_COLUMNS_SQL = S.sql_named(TRIM_TEXT_COLUMNS_SQL, [
    'id', 'snapshot_date', 'source_file', 'title', 'compartments', 'comfort', 'height_code', 'structure', 'type',
    'vat', 'website'
])
NORMALIZE_LAYOUT_COMFORT_SQL = S.sql_named(NORMALIZE_LAYOUT_COMFORT_SQL, [
    'id', 'snapshot_date', 'source_file', 'compartments', 'compartments_rank', 'comfort', 'comfort_rank'
])
CATEGORY_COUNTS_SQL = S.sql_named(CATEGORY_COUNTS_SQL, ['column_name', 'value', 'level_rank', 'n'])
LABEL_HOUSES_BY_KEYWORDS_SQL = S.sql_named(LABEL_HOUSES_BY_KEYWORDS_SQL, [
    'id', 'snapshot_date', 'source_file', 'title', 'type'
])
CLASSIFY_BUILDING_TYPE_SQL = S.sql_named(CLASSIFY_BUILDING_TYPE_SQL, [
    'id', 'snapshot_date', 'source_file', 'type', 'type_rule'
])
KEYWORD_TITLE_FILTER_SQL = S.sql_named(KEYWORD_TITLE_FILTER_SQL, ['id', 'snapshot_date', 'title', 'source_file'])
EXCLUDE_LOCALITIES_SQL = S.sql_named(EXCLUDE_LOCALITIES_SQL, ['id', 'snapshot_date', 'website', 'source_file'])
OUTLIER_AUDIT_SQL = S.sql_named(OUTLIER_AUDIT_SQL, [
    'check', 'position', 'id', 'snapshot_date', 'value', 'source_file'
])
CLEAN_TYPED_LISTINGS_SQL = S.sql_named(CLEAN_TYPED_LISTINGS_SQL, [
    'id', 'title', 'snapshot_date', 'compartments', 'compartments_rank', 'comfort', 'comfort_rank', 'floor',
    'bathrooms', 'kitchens', 'rooms', 'built_area', 'usable_area', 'total_usable_area', 'construction_year',
    'balconies', 'garages', 'parking_spots', 'height', 'structure', 'type', 'price', 'vat', 'total_price',
    'latitude', 'longitude'
])
CLEAN_BOUNDED_LISTINGS_SQL = S.sql_named(CLEAN_BOUNDED_LISTINGS_SQL, [
    'id', 'title', 'snapshot_date', 'compartments', 'comfort', 'floor', 'bathrooms', 'kitchens', 'rooms',
    'built_area', 'usable_area', 'total_usable_area', 'construction_year', 'balconies', 'garages',
    'parking_spots', 'height_code', 'structure', 'type', 'price', 'vat', 'total_price', 'latitude', 'longitude',
    'source_file'
])
CLEAN_STATISTICAL_LISTINGS_SQL = S.sql_named(CLEAN_STATISTICAL_LISTINGS_SQL, [
    'id', 'title', 'snapshot_date', 'compartments', 'compartments_rank', 'comfort', 'comfort_rank', 'floor',
    'bathrooms', 'kitchens', 'rooms', 'built_area', 'usable_area', 'total_usable_area', 'construction_year',
    'balconies', 'garages', 'parking_spots', 'height', 'structure', 'type', 'price', 'vat', 'total_price',
    'latitude', 'longitude'
])
HOLDOUT_SPLIT_SQL = S.sql_named(HOLDOUT_SPLIT_SQL, [
    'id', 'snapshot_date', 'price', 'latitude', 'longitude', 'source_file', 'holdout'
])
IMPUTE_LISTINGS_SQL = S.sql_named(IMPUTE_LISTINGS_SQL, [
    'id', 'snapshot_date', 'floor', 'bathrooms', 'kitchens', 'rooms', 'built_area', 'usable_area',
    'total_usable_area', 'construction_year', 'balconies', 'garages', 'parking_spots', 'height', 'source_file'
])
ZSCORE_OUTLIER_FILTER_SQL = S.sql_named(ZSCORE_OUTLIER_FILTER_SQL, [
    'id', 'snapshot_date', 'total_price', 'usable_area', 'rooms', 'source_file'
])
STANDARDIZE_COLUMNS_SQL = S.sql_named(STANDARDIZE_COLUMNS_SQL, [
    'id', 'snapshot_date', 'source_file', 'z_total_price', 'z_usable_area', 'z_rooms'
])
FILL_TEXT_MODE_SQL = S.sql_named(FILL_TEXT_MODE_SQL, [
    'id', 'snapshot_date', 'source_file', 'compartments', 'comfort', 'structure', 'type'
])
DROP_SPARSE_ROWS_SQL = S.sql_named(DROP_SPARSE_ROWS_SQL, ['id', 'snapshot_date', 'source_file', 'n_missing'])
DROP_SPARSE_COLUMNS_SQL = S.sql_named(DROP_SPARSE_COLUMNS_SQL, ['column_name', 'share_missing', 'kept'])
COORDINATES_FROM_OTHER_WEEKS_SQL = S.sql_named(COORDINATES_FROM_OTHER_WEEKS_SQL, [
    'id', 'snapshot_date', 'source_file', 'latitude', 'longitude', 'filled'
])
MISSING_VALUE_COUNTS_SQL = S.sql_named(MISSING_VALUE_COUNTS_SQL, ['column_name', 'n_rows', 'n_missing', 'share'])
NUMERIC_SUMMARY_SQL = S.sql_named(NUMERIC_SUMMARY_SQL, [
    'column_name', 'min', 'q1', 'median', 'mean', 'q3', 'max', 'n_missing'
])
HEIGHT_STOREYS_SQL = S.sql_named(HEIGHT_STOREYS_SQL, ['height_code', 'first_number', 'all_numbers', 'n_rows'])
VERIFY_TOTAL_PRICE_SQL = S.sql_named(VERIFY_TOTAL_PRICE_SQL, [
    'id', 'snapshot_date', 'source_file', 'price', 'vat', 'total_price', 'expected_total'
])
LISTING_LOOKUP_SQL = S.sql_named(LISTING_LOOKUP_SQL, [
    'id', 'snapshot_date', 'rooms', 'balconies', 'total_price', 'source_file'
])
DUPLICATE_LISTING_GROUPS_SQL = S.sql_named(DUPLICATE_LISTING_GROUPS_SQL, [
    'snapshot_date', 'latitude', 'longitude', 'rooms', 'usable_area', 'floor', 'n_ids', 'ids'
])
