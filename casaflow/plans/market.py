"""Market jobs: price per square metre, buyer shortlist, rankings, weekly views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow import presets
from casaflow.functions import first_number, id_from_url, latest_weekday_on_or_before
from casaflow.operators import history as HI
from casaflow.operators.clean import exclude_localities
from casaflow.operators.joins import join_null_safe, spread_join
from casaflow.operators.quantiles import grouped_quantiles
from casaflow.operators.rank import number_rows, top_n_with_ties
from casaflow.plans.crawl import index_links, page_fields
from casaflow.plans.history import apartment_history, house_history, union_property_histories
from casaflow.sources import snapshots as S

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def snapshot_day(as_of: str) -> object:
    return latest_weekday_on_or_before(as_of, presets.SNAPSHOT_WEEKDAY)


def with_area_metrics(h: DataFrame) -> DataFrame:
    """Adds ``area`` (usable, else built), ``floor_position`` and ``price_per_sqm``."""
    area = F.coalesce(F.col("usable_area"), F.col("built_area"))
    return h.withColumns({
        "area": area,
        "floor_position": (first_number(F.col("height_code")) - F.col("floor")).cast("int"),
        "price_per_sqm": F.try_divide(F.col("total_price"), area),
    })


def price_per_area_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every H row's area with fallback, floor position below the top and price per m²."""
    return with_area_metrics(apartment_history(spark, base_dir)).select(
        "id", "snapshot_date", "source_file", "area", "floor_position", "price_per_sqm")


def criteria(min_area=presets.MIN_USABLE_AREA, min_year=presets.MIN_CONSTRUCTION_YEAR,
             max_price=presets.MAX_TOTAL_PRICE, max_floor_position=presets.MAX_FLOOR_POSITION,
             area: str = "usable_area") -> Column:
    """The buyer's hard criteria; a null in any tested value fails."""
    cond = ((F.col(area) > min_area) & (F.col("construction_year") > min_year) & F.col("parking_spots").isNotNull()
            & (F.col("total_price") < max_price) & (F.col("floor_position") < max_floor_position))
    return F.coalesce(cond, F.lit(False))


def criteria_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """H rows of every week that meet the buyer criteria, with nothing filled first."""
    h = apartment_history(spark, base_dir).withColumn(
        "floor_position", (first_number(F.col("height_code")) - F.col("floor")).cast("int"))
    return h.where(criteria()).select("id", "snapshot_date", "usable_area", "construction_year", "parking_spots",
                                      "total_price", "floor_position", "source_file")


def live_links(spark: SparkSession, base_dir: str, day, kind: str = "apartment") -> DataFrame:
    """Links on the index pages of ``day`` for one kind of property, with the offer ID of each."""
    fields = page_fields(spark, base_dir).where(
        (F.col("property_kind") == kind) & (F.col("run_date") == F.lit(day)))
    return index_links(fields).select(F.col("url").alias("link"), id_from_url(F.col("url")).alias("link_id"))


SHORTLIST_COLUMNS = ["id", "compartments", "floor", "bathrooms", "usable_area", "construction_year", "total_price",
                     "price_per_sqm", "website"]


def shortlist_order() -> list[Column]:
    """Cheapest per m² first, ties broken by id and then URL."""
    return [F.col("price_per_sqm").asc(), F.col("id").asc(), F.col("website").asc()]


def shortlist_candidates(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF) -> DataFrame:
    """Distinct shortlist rows (unnumbered): criteria met and still linked online."""
    d = snapshot_day(as_of)
    h = apartment_history(spark, base_dir).where(F.col("snapshot_date") == F.lit(d))
    area = F.coalesce(F.col("usable_area"), F.col("built_area"))
    rows = h.withColumns({
        "usable_area": area,
        "floor_position": (first_number(F.col("height_code")) - F.col("floor")).cast("int"),
        "price_per_sqm": F.try_divide(F.col("total_price"), area),
    }).where(criteria())
    rows = rows.select(*[c for c in SHORTLIST_COLUMNS if c != "website"]).distinct()
    links = exclude_localities(live_links(spark, base_dir, d), column="link").distinct()
    joined = spread_join(rows, links, "id", "link_id").withColumn("website", F.col("link"))
    return joined.select(*SHORTLIST_COLUMNS).distinct()


def shortlist_apartments(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF) -> DataFrame:
    """The latest snapshot's qualifying apartments still online, cheapest per m² first."""
    numbered = number_rows(shortlist_candidates(spark, base_dir, as_of), shortlist_order())
    return numbered.select(F.col("position").cast("int"), *SHORTLIST_COLUMNS)


def top_ten_apartments(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF,
                       n: int = 10) -> DataFrame:
    """The ``n`` shortlisted apartments cheapest per m² (a bounded top-k, no full sort)."""
    top = shortlist_candidates(spark, base_dir, as_of).orderBy(*shortlist_order()).limit(n)
    w = Window.orderBy(*shortlist_order())
    return top.withColumn("position", F.row_number().over(w).cast("int")).select("position", *SHORTLIST_COLUMNS)


HOUSE_SHORTLIST_COLUMNS = ["id", "rooms", "bathrooms", "land_area", "usable_area", "construction_year", "total_price",
                           "price_per_sqm", "website"]


def land_area_sqm(text: Column) -> Column:
    """Square metres in a land area text: its first number, times 100 where it is given in ares ("ari")."""
    number = F.nullif(F.regexp_extract(text, "[0-9]+", 0), F.lit("")).cast("double")
    return number * F.when(F.lower(text).contains("ari"), 100.0).otherwise(1.0)


def house_shortlist_of(rows: DataFrame, links: DataFrame, max_total_price: float | None = None) -> DataFrame:
    """Recent houses with land among ``rows`` that ``links`` still lead to, numbered from the cheapest per m²."""
    rows = rows.where(
        (F.col("usable_area") > presets.MIN_USABLE_AREA) & (F.col("construction_year") > presets.MIN_CONSTRUCTION_YEAR)
        & F.col("total_price").isNotNull())
    if max_total_price is not None:
        rows = rows.where(F.col("total_price") < max_total_price)
    rows = (rows.withColumns({"land_area": land_area_sqm(F.col("land_area")),
                              "price_per_sqm": F.col("total_price") / F.col("usable_area")})
            .where(F.col("land_area") > 0).select(*HOUSE_SHORTLIST_COLUMNS[:-1]).distinct())
    links = exclude_localities(links, column="link").distinct()
    found = spread_join(rows, links, "id", "link_id").withColumn("website", F.col("link"))
    first = ["price_per_sqm", "id", "website"]
    order = [F.col(c).asc() for c in [*first, *[c for c in HOUSE_SHORTLIST_COLUMNS if c not in first]]]
    return number_rows(found.select(*HOUSE_SHORTLIST_COLUMNS), order).select(
        F.col("position").cast("int"), *HOUSE_SHORTLIST_COLUMNS)


def house_shortlist(spark: SparkSession, base_dir: str, as_of: str = presets.DEFAULT_AS_OF,
                    max_total_price: float | None = None) -> DataFrame:
    """The latest snapshot's recent houses with land that are still online, cheapest per m² first.

    ``max_total_price`` keeps only cheaper ones. A house with several live links has a row for each.
    """
    d = snapshot_day(as_of)
    rows = house_history(spark, base_dir).where(F.col("snapshot_date") == F.lit(d))
    return house_shortlist_of(rows, live_links(spark, base_dir, d, "house"), max_total_price)


def top_priced_listings(spark: SparkSession, base_dir: str, n: int = 10,
                        as_of: str = presets.DEFAULT_AS_OF) -> DataFrame:
    """The ``n`` most expensive rows of the latest snapshot, ties at the boundary kept."""
    d = snapshot_day(as_of)
    h = apartment_history(spark, base_dir).where((F.col("snapshot_date") == F.lit(d))
                                                 & F.col("total_price").isNotNull())
    ranked = top_n_with_ties(h.select("id", "snapshot_date", "total_price", "source_file"),
                             F.col("total_price").desc(), n)
    return ranked.select("id", "snapshot_date", "total_price", F.col("rank").cast("int"), "source_file")


def locality(website: Column, marker: str = presets.LOCALITY_MARKER) -> Column:
    """The URL segment after the first ``marker``, up to the next '/'; null when absent."""
    pos = F.instr(website, marker)
    rest = F.substr(website, pos + len(marker))
    return F.when((pos > 0) & (F.instr(rest, "/") > 0), F.substring_index(rest, "/", 1))


def with_locality(h: DataFrame) -> DataFrame:
    return with_area_metrics(h).withColumn("locality", locality(F.col("website")))


def locality_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median price per m² and counts per (snapshot_date, locality)."""
    rows = with_locality(apartment_history(spark, base_dir)).where(F.col("locality").isNotNull())
    keys = ["snapshot_date", "locality"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    medians = grouped_quantiles(rows, "price_per_sqm", [0.5], keys).withColumnRenamed("q_0", "median_price_per_sqm")
    return join_null_safe(counts, medians, keys).select(*keys, "n_rows", "n_ids", "median_price_per_sqm")


def cheapest_per_locality(spark: SparkSession, base_dir: str, n: int = 3,
                          as_of: str = presets.DEFAULT_AS_OF) -> DataFrame:
    """The ``n`` cheapest rows per m² in each locality of the latest snapshot, ties kept."""
    d = snapshot_day(as_of)
    rows = with_locality(apartment_history(spark, base_dir)).where(
        (F.col("snapshot_date") == F.lit(d)) & F.col("locality").isNotNull() & F.col("price_per_sqm").isNotNull())
    ranked = top_n_with_ties(rows.select("locality", "id", "price_per_sqm", "source_file"),
                             F.col("price_per_sqm").asc(), n, partition=["locality"])
    return ranked.select("locality", F.col("rank").cast("int"), "id", "price_per_sqm", "source_file")


def weekly_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week: rows, distinct listings, exact median price per m², mean total price."""
    rows = with_area_metrics(apartment_history(spark, base_dir)).where(F.col("snapshot_date").isNotNull())
    counts = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
        F.avg("total_price").alias("mean_total_price"))
    medians = grouped_quantiles(rows, "price_per_sqm", [0.5], ["snapshot_date"]) \
        .withColumnRenamed("q_0", "median_price_per_sqm")
    return counts.join(medians, "snapshot_date").select("snapshot_date", "n_rows", "n_ids", "median_price_per_sqm",
                                                        "mean_total_price")


def approx_price_quantiles(spark: SparkSession, base_dir: str, quantiles=QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate weekly quantiles of price per m² (rank error at most n / accuracy)."""
    rows = with_area_metrics(apartment_history(spark, base_dir)).where(
        F.col("snapshot_date").isNotNull() & F.col("price_per_sqm").isNotNull())
    q = rows.groupBy("snapshot_date").agg(
        F.percentile_approx("price_per_sqm", list(quantiles), accuracy).alias("values"))
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return q.select("snapshot_date", F.inline(F.arrays_zip(ps.alias("p"), F.col("values").alias("value"))))


def approx_distinct_listings(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ids per (week, locality) from mergeable HLL sketches.

    The sketch column can be stored and unioned across weeks with
    ``hll_union_agg`` without rereading rows.
    """
    rows = with_locality(apartment_history(spark, base_dir)).where(F.col("snapshot_date").isNotNull())
    sketches = rows.groupBy("snapshot_date", "locality").agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))
    return sketches.select("snapshot_date", "locality", F.hll_sketch_estimate("sketch").alias("n_ids_approx"))


def listing_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each listing stayed online, with the weeks it was missing in between."""
    return HI.listing_lifetimes(apartment_history(spark, base_dir))


def weekly_listing_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings new and gone between consecutive weekly snapshots."""
    return HI.weekly_churn(apartment_history(spark, base_dir))


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a listing's asking price between neighbouring priced weeks."""
    return HI.price_change_events(apartment_history(spark, base_dir))


def listing_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's asking price as validity periods."""
    return HI.price_periods(apartment_history(spark, base_dir))


def current_listings_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current-state row per listing over the whole history."""
    return HI.current_listings(apartment_history(spark, base_dir))


def attach_live_links(spark: SparkSession, base_dir: str, d: str = "2020-09-29") -> DataFrame:
    """A stored snapshot's rows with the links now on the index pages, by offer ID."""
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    h = apartment_history(spark, base_dir).where(F.col("snapshot_date") == F.lit(d))
    left = h.select("id", "snapshot_date", "total_price").distinct()
    links = live_links(spark, base_dir, d).distinct()
    linked = spread_join(left, links, "id", "link_id").select(*left.columns, "link")
    without = left.join(links, left["id"] == links["link_id"], "left_anti").withColumn("link", F.lit(None).cast("string"))
    return linked.union(without).distinct()


# --- DuckDB statements of the same results, used by the tests ---

_D = S.sql_latest_weekday(presets.DEFAULT_AS_OF)
_FLOOR_POS = f"CAST({S.sql_first_number('height_code')} - floor AS INTEGER)"
_METRICS = f"""m AS (SELECT *, coalesce(usable_area, built_area) AS area, {_FLOOR_POS} AS floor_position,
  CASE WHEN coalesce(usable_area, built_area) = 0 THEN NULL
       ELSE total_price / coalesce(usable_area, built_area) END AS price_per_sqm,
  CASE WHEN strpos(website, '{presets.LOCALITY_MARKER}') > 0
        AND strpos(substr(website, strpos(website, '{presets.LOCALITY_MARKER}') + {len(presets.LOCALITY_MARKER)}), '/') > 0
       THEN split_part(substr(website, strpos(website, '{presets.LOCALITY_MARKER}') + {len(presets.LOCALITY_MARKER)}), '/', 1)
  END AS locality FROM h)"""
_CRITERIA = (f"usable_area > {presets.MIN_USABLE_AREA} AND construction_year > {presets.MIN_CONSTRUCTION_YEAR} "
             f"AND parking_spots IS NOT NULL AND total_price < {presets.MAX_TOTAL_PRICE} "
             f"AND floor_position < {presets.MAX_FLOOR_POSITION}")

PRICE_PER_AREA_METRICS_SQL = S.with_history(
    f", {_METRICS} SELECT id, snapshot_date, source_file, area, floor_position, price_per_sqm FROM m")
CRITERIA_FILTER_SQL = S.with_history(f""", {_METRICS}
SELECT id, snapshot_date, usable_area, construction_year, parking_spots, total_price, floor_position, source_file
FROM m WHERE {_CRITERIA}""")
TOP_PRICED_LISTINGS_SQL = S.with_history(f"""
SELECT * FROM (SELECT id, snapshot_date, total_price,
  CAST(rank() OVER (ORDER BY total_price DESC) AS INTEGER) AS rank, source_file
  FROM h WHERE snapshot_date = {_D} AND total_price IS NOT NULL) WHERE rank <= 10""")
CHEAPEST_PER_LOCALITY_SQL = S.with_history(f""", {_METRICS}
SELECT * FROM (SELECT locality, CAST(rank() OVER (PARTITION BY locality ORDER BY price_per_sqm) AS INTEGER) AS r,
  id, price_per_sqm, source_file FROM m
  WHERE snapshot_date = {_D} AND locality IS NOT NULL AND price_per_sqm IS NOT NULL) WHERE r <= 3""")
LOCALITY_PRICE_STATS_SQL = S.with_history(f""", {_METRICS}
SELECT snapshot_date, locality, count(*), count(DISTINCT id), median(price_per_sqm) FROM m
WHERE locality IS NOT NULL GROUP BY ALL""")
WEEKLY_MARKET_SUMMARY_SQL = S.with_history(f""", {_METRICS}
SELECT snapshot_date, count(*), count(DISTINCT id), median(price_per_sqm), avg(total_price) FROM m
WHERE snapshot_date IS NOT NULL GROUP BY ALL""")
_WEEKS = """wk AS (SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) - 1 AS INTEGER) AS w
  FROM (SELECT DISTINCT snapshot_date FROM h WHERE snapshot_date IS NOT NULL)),
p AS (SELECT DISTINCT id, h.snapshot_date, w FROM h JOIN wk USING (snapshot_date))"""
LISTING_LIFETIMES_SQL = S.with_history(f""", {_WEEKS}
SELECT id, min(snapshot_date), max(snapshot_date), CAST(count(*) AS INTEGER),
  CAST((SELECT count(*) FROM wk WHERE wk.snapshot_date > min(p.snapshot_date)
        AND wk.snapshot_date < max(p.snapshot_date)) - (count(*) - CASE WHEN count(*) > 1 THEN 2 ELSE 1 END)
       AS INTEGER) FROM p GROUP BY id""")
WEEKLY_LISTING_CHURN_SQL = S.with_history(f""", {_WEEKS}
SELECT wk.snapshot_date,
  (SELECT count(*) FROM p WHERE p.w = wk.w),
  (SELECT count(*) FROM p WHERE p.w = wk.w AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND q.w = wk.w - 1)),
  (SELECT count(*) FROM p WHERE p.w = wk.w - 1 AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND q.w = wk.w))
FROM wk""")
_WEEK_PRICE = """wp AS (SELECT id, snapshot_date, min(total_price) AS price, min(website) AS site FROM h
  WHERE snapshot_date IS NOT NULL GROUP BY ALL)"""
PRICE_CHANGE_EVENTS_SQL = S.with_history(f""", {_WEEK_PRICE},
l AS (SELECT id, snapshot_date AS to_date, price AS new_price,
        lag(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_date,
        lag(price) OVER (PARTITION BY id ORDER BY snapshot_date) AS old_price FROM wp WHERE price IS NOT NULL)
SELECT id, from_date, to_date, old_price, new_price,
  CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END FROM l
WHERE from_date IS NOT NULL AND old_price <> new_price""")
LISTING_PRICE_HISTORY_SQL = S.with_history(f""", {_WEEK_PRICE},
s AS (SELECT *, CASE WHEN lag(price) OVER (PARTITION BY id ORDER BY snapshot_date) IS NOT DISTINCT FROM price
                      AND row_number() OVER (PARTITION BY id ORDER BY snapshot_date) > 1 THEN 0 ELSE 1 END AS st
      FROM wp),
r AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY snapshot_date) AS run FROM s),
g AS (SELECT id, run, min(snapshot_date) AS vf, max(snapshot_date) AS vt, min(price) AS price FROM r GROUP BY ALL)
SELECT id, vf, vt, price, run = max(run) OVER (PARTITION BY id) FROM g""")
CURRENT_LISTINGS_UPSERT_SQL = S.with_history(f""", {_WEEK_PRICE},
per AS (SELECT id, min(snapshot_date) AS fs, max(snapshot_date) AS ls, CAST(count(*) AS INTEGER) AS ws,
          list(price ORDER BY snapshot_date DESC)[1] AS lp, list(site ORDER BY snapshot_date DESC)[1] AS lw FROM wp GROUP BY id)
SELECT id, fs, ls, ws, ls = (SELECT max(snapshot_date) FROM h), lp, lw FROM per""")

_LINKS = """links AS (SELECT DISTINCT replace(l, '&amp;', '&') AS link FROM (
    SELECT unnest(regexp_extract_all(p.html, '<a itemprop="name" href="([^"]*)"', 1)) AS l
    FROM listing_pages p JOIN crawl_runs r USING (run_id)
    WHERE p.page_kind = 'index' AND p.http_status = 200 AND p.html IS NOT NULL
      AND r.property_kind = 'apartment' AND r.run_date = {d})),
lk AS (SELECT link, CASE WHEN len(regexp_extract_all(link, 'X[A-Z0-9]+')) = 1
                         THEN regexp_extract(link, 'X[A-Z0-9]+') END AS link_id FROM links)"""
_SHORT = f""", {_LINKS.format(d=_D)},
c AS (SELECT id, compartments, floor, bathrooms, coalesce(usable_area, built_area) AS usable_area, construction_year,
        total_price, CASE WHEN coalesce(usable_area, built_area) = 0 THEN NULL
                          ELSE total_price / coalesce(usable_area, built_area) END AS price_per_sqm,
        {_FLOOR_POS} AS floor_position, parking_spots FROM h WHERE snapshot_date = {_D}),
s AS (SELECT DISTINCT c.id, compartments, floor, bathrooms, usable_area, construction_year, total_price,
        price_per_sqm, lk.link AS website FROM c JOIN lk ON c.id = lk.link_id
      WHERE {_CRITERIA} AND NOT ({' OR '.join(f"contains(lk.link, '{w}')" for w in presets.EXCLUDED_LOCALITIES)}))
SELECT CAST(row_number() OVER (ORDER BY price_per_sqm, id, website) AS INTEGER) AS position, * FROM s"""
SHORTLIST_APARTMENTS_SQL = S.with_history(_SHORT)
TOP_TEN_APARTMENTS_SQL = S.with_history(f", sl AS (WITH {_SHORT.lstrip(', ')}) SELECT * FROM sl WHERE position <= 10")
ATTACH_LIVE_LINKS_SQL = S.with_history(f""", {_LINKS.format(d="DATE '2020-09-29'")}
SELECT DISTINCT l.id, l.snapshot_date, l.total_price, lk.link FROM
  (SELECT DISTINCT id, snapshot_date, total_price FROM h WHERE snapshot_date = DATE '2020-09-29') l
  LEFT JOIN lk ON l.id = lk.link_id""")


def house_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week of the house history: rows, distinct listings, median price per m² of usable area, mean price."""
    from casaflow.plans.history import house_history

    rows = house_history(spark, base_dir).where(F.col("snapshot_date").isNotNull()).withColumn(
        "price_per_sqm", F.try_divide(F.col("total_price"), F.col("usable_area")))
    counts = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
        F.avg("total_price").alias("mean_total_price"))
    medians = grouped_quantiles(rows, "price_per_sqm", [0.5], ["snapshot_date"]) \
        .withColumnRenamed("q_0", "median_price_per_sqm")
    return counts.join(medians, "snapshot_date").select("snapshot_date", "n_rows", "n_ids", "median_price_per_sqm",
                                                        "mean_total_price")


HOUSE_MARKET_SUMMARY_SQL = S.with_history("""
SELECT snapshot_date, count(*), count(DISTINCT id),
       median(CASE WHEN usable_area = 0 THEN NULL ELSE total_price / usable_area END), avg(total_price)
FROM hh WHERE snapshot_date IS NOT NULL GROUP BY ALL""")

# Output columns named as the job names them.
PRICE_PER_AREA_METRICS_SQL = S.sql_named(PRICE_PER_AREA_METRICS_SQL, [
    'id', 'snapshot_date', 'source_file', 'area', 'floor_position', 'price_per_sqm'
])
CRITERIA_FILTER_SQL = S.sql_named(CRITERIA_FILTER_SQL, [
    'id', 'snapshot_date', 'usable_area', 'construction_year', 'parking_spots', 'total_price', 'floor_position',
    'source_file'
])
TOP_PRICED_LISTINGS_SQL = S.sql_named(TOP_PRICED_LISTINGS_SQL, [
    'id', 'snapshot_date', 'total_price', 'rank', 'source_file'
])
CHEAPEST_PER_LOCALITY_SQL = S.sql_named(CHEAPEST_PER_LOCALITY_SQL, [
    'locality', 'rank', 'id', 'price_per_sqm', 'source_file'
])
LOCALITY_PRICE_STATS_SQL = S.sql_named(LOCALITY_PRICE_STATS_SQL, [
    'snapshot_date', 'locality', 'n_rows', 'n_ids', 'median_price_per_sqm'
])
WEEKLY_MARKET_SUMMARY_SQL = S.sql_named(WEEKLY_MARKET_SUMMARY_SQL, [
    'snapshot_date', 'n_rows', 'n_ids', 'median_price_per_sqm', 'mean_total_price'
])
LISTING_LIFETIMES_SQL = S.sql_named(LISTING_LIFETIMES_SQL, [
    'id', 'first_seen', 'last_seen', 'weeks_seen', 'weeks_absent'
])
WEEKLY_LISTING_CHURN_SQL = S.sql_named(WEEKLY_LISTING_CHURN_SQL, ['snapshot_date', 'n_active', 'n_new', 'n_removed'])
PRICE_CHANGE_EVENTS_SQL = S.sql_named(PRICE_CHANGE_EVENTS_SQL, [
    'id', 'from_date', 'to_date', 'old_price', 'new_price', 'change_pct'
])
LISTING_PRICE_HISTORY_SQL = S.sql_named(LISTING_PRICE_HISTORY_SQL, [
    'id', 'valid_from', 'valid_to', 'total_price', 'is_current'
])
CURRENT_LISTINGS_UPSERT_SQL = S.sql_named(CURRENT_LISTINGS_UPSERT_SQL, [
    'id', 'first_seen', 'last_seen', 'weeks_seen', 'is_active', 'latest_total_price', 'latest_website'
])
SHORTLIST_APARTMENTS_SQL = S.sql_named(SHORTLIST_APARTMENTS_SQL, [
    'position', 'id', 'compartments', 'floor', 'bathrooms', 'usable_area', 'construction_year', 'total_price',
    'price_per_sqm', 'website'
])
TOP_TEN_APARTMENTS_SQL = S.sql_named(TOP_TEN_APARTMENTS_SQL, [
    'position', 'id', 'compartments', 'floor', 'bathrooms', 'usable_area', 'construction_year', 'total_price',
    'price_per_sqm', 'website'
])
ATTACH_LIVE_LINKS_SQL = S.sql_named(ATTACH_LIVE_LINKS_SQL, ['id', 'snapshot_date', 'total_price', 'link'])
HOUSE_MARKET_SUMMARY_SQL = S.sql_named(HOUSE_MARKET_SUMMARY_SQL, [
    'snapshot_date', 'n_rows', 'n_ids', 'median_price_per_sqm', 'mean_total_price'
])


def locality_price_trend(spark: SparkSession, base_dir: str, min_rows: int = 5) -> DataFrame:
    """Week-over-week change of each locality's median price per m².

    One row per (locality, week) that has a previous snapshot week of the same
    locality, both weeks holding at least ``min_rows`` rows. The per-locality
    window sees one row per week, so no group grows with the data.
    """
    stats = locality_price_stats(spark, base_dir).where(F.col("n_rows") >= min_rows)
    w = Window.partitionBy("locality").orderBy("snapshot_date")
    prev = stats.select(
        "locality", "snapshot_date", "median_price_per_sqm",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("median_price_per_sqm").over(w).alias("previous_median"))
    change = F.when(F.col("previous_median") != 0, (F.col("median_price_per_sqm") - F.col("previous_median"))
                    / F.col("previous_median") * 100)
    return prev.where(F.col("previous_date").isNotNull()).select(
        "locality", "snapshot_date", "previous_date", "previous_median", "median_price_per_sqm",
        change.alias("change_pct"))


LOCALITY_PRICE_TREND_SQL = S.sql_named(S.with_history(f""", {_METRICS},
st AS (SELECT snapshot_date, locality, count(*) AS n, median(price_per_sqm) AS med FROM m
       WHERE locality IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
l AS (SELECT locality, snapshot_date, med, lag(snapshot_date) OVER (PARTITION BY locality ORDER BY snapshot_date) AS pd,
             lag(med) OVER (PARTITION BY locality ORDER BY snapshot_date) AS pm FROM st)
SELECT locality, snapshot_date, pd, pm, med, CASE WHEN pm <> 0 THEN (med - pm) / pm * 100 END FROM l
WHERE pd IS NOT NULL"""), ["locality", "snapshot_date", "previous_date", "previous_median", "median_price_per_sqm",
                           "change_pct"])


def asking_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly price index per kind of property, from listings priced both in a week and in the one before.

    ``change`` is the geometric mean of their price ratios, so a changing mix of listings doesn't move the
    index. It starts at 100 and stays where no listing can be compared. A listing's price is its smallest of
    the week.
    """
    weeks = (union_property_histories(spark, base_dir)
             .where(F.col("id").isNotNull() & F.col("snapshot_date").isNotNull() & (F.col("total_price") > 0))
             .groupBy("property_kind", "id", "snapshot_date").agg(F.min("total_price").alias("price")))
    by_date = Window.partitionBy("property_kind").orderBy("snapshot_date")
    dates = (weeks.select("property_kind", "snapshot_date").distinct()
             .withColumn("date_before", F.lag("snapshot_date").over(by_date)))
    own = Window.partitionBy("property_kind", "id").orderBy("snapshot_date")
    ratios = weeks.select("property_kind", "snapshot_date", F.lag("snapshot_date").over(own).alias("own_before"),
                          F.log(F.col("price") / F.lag("price").over(own)).alias("log_ratio"))
    matched = F.when(F.col("own_before") == F.col("date_before"), F.col("log_ratio"))
    changes = (ratios.join(dates, ["property_kind", "snapshot_date"]).groupBy("property_kind", "snapshot_date")
               .agg(F.count(matched).alias("n_matched"), F.avg(matched).alias("log_change")))
    return changes.select("property_kind", "snapshot_date", "n_matched", F.exp("log_change").alias("change"),
                          (100 * F.exp(F.sum(F.coalesce("log_change", F.lit(0.0))).over(by_date))).alias("price_index"))
