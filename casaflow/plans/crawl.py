"""Crawl-page jobs: good fetches, links, coverage, field extraction, snapshots.

Pages are filtered and projected before the single Python parse
(``extract_fields``); the results are array columns that the rest of each
job handles with built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import presets
from casaflow.functions import (
    first_digit, first_number, id_from_url, id_match_count, read_double, scaled_usd_price, trim_edges, vat_flag,
)
from casaflow.operators.joins import broadcast_if_small
from casaflow.plans.history import apartment_history
from casaflow.sources import pages as P
from casaflow.sources import snapshots as S
from casaflow.sources import store
from casaflow.session import scratch_path
from casaflow.sources.tables import read_table, spread_for_parsing, write_partitions, write_tables

FIELD_COLUMNS = ["page_id", "offer_ids", "titles", "price_attrs", "price_texts", "vat_notes", "items", "map_urls"]


def pages_with_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored fetch with the date and property kind of its run."""
    return P.with_run(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "crawl_runs"))


def latest_good_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_fetch(P.good_pages(pages_with_runs(spark, base_dir)))


PAGE_COLUMNS = ["page_id", "run_id", "url", "page_kind", "fetched_at"]


def page_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every good fetch parsed once, with the date and property kind of its run.

    The parse is the costly step of every page job, so its result is kept in the store (see ``sources.store``),
    partitioned by run. The runs are joined to it when it is read: a filter on their date prunes the
    partitions, and a new run leaves the parsed pages as they are.
    """
    def build(raw: DataFrame) -> DataFrame:
        keep = [*PAGE_COLUMNS, store.FILE]
        return P.extract_fields(spread_for_parsing(P.good_pages(raw).select(*keep, "html")), keep=keep)

    parsed = store.stored(spark, f"{base_dir.rstrip('/')}/listing_pages.parquet", "page_fields", build, partition_by="run_id")
    return P.with_run(parsed, read_table(spark, base_dir, "crawl_runs"))


def latest_fields(fields: DataFrame) -> DataFrame:
    """Parsed pages restricted to the latest good fetch per (url, run_date)."""
    return P.latest_fetch(fields)


def latest_page_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One good copy per (url, run_date): the latest fetch."""
    return latest_good_fetches(spark, base_dir).select("url", "run_date", "page_id", "run_id", "page_kind",
                                                       "fetched_at", "html")


def index_links(fields: DataFrame) -> DataFrame:
    """Distinct (run_date, property_kind, url) links of parsed good index pages."""
    index = fields.where(F.col("page_kind") == "index")
    return index.select("run_date", "property_kind", F.explode("links").alias("url")).distinct()


def extract_index_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct detail links found on each crawl date's index pages."""
    return index_links(page_fields(spark, base_dir))


def index_page_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index pages each crawl date was meant to fetch but has no good copy of."""
    runs = read_table(spark, base_dir, "crawl_runs")
    plan = runs.groupBy("property_kind", "run_date").agg(F.max("max_pages").alias("max_pages"),
                                                         F.min("url_prefix").alias("url_prefix"))
    expected = plan.where(F.col("max_pages") >= 1).select("property_kind", "run_date", "url_prefix",
                           F.explode(F.sequence(F.lit(1), F.col("max_pages"))).alias("page_no"))
    expected = expected.withColumn("url", F.concat(F.col("url_prefix"), F.col("page_no").cast("string")))
    good = (P.good_pages(pages_with_runs(spark, base_dir)).where(F.col("page_kind") == "index")
            .select("property_kind", "run_date", "url").distinct())
    return expected.join(good, ["property_kind", "run_date", "url"], "left_anti").select(
        "property_kind", "run_date", F.col("page_no").cast("int"), "url")


def detail_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed good detail pages."""
    return page_fields(spark, base_dir).where(F.col("page_kind") == "detail")


def extract_listing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each good detail page parsed once into raw field lists."""
    return detail_fields(spark, base_dir).select(*FIELD_COLUMNS)


def label_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (label, property_kind, column_name); copies of one label collapse."""
    labels = read_table(spark, base_dir, "attribute_labels").select("label", "property_kind", "column_name")
    return broadcast_if_small(labels.distinct(), 100_000)


def _items_with_position(items: Column) -> Column:
    """Items with their 1-based position within their own list, computed in place."""
    return F.transform(items, lambda x, i: F.struct(
        x["list"].alias("list"),
        F.size(F.filter(F.slice(items, 1, i + 1), lambda y: y["list"] == x["list"])).cast("int").alias("position"),
        x["label"].alias("label"), x["value"].alias("value")))


def attribute_pairs(fields: DataFrame, labels: DataFrame) -> DataFrame:
    """Long table of items with their mapped column name (null when the label is unknown).

    ``fields`` needs ``page_id``, ``property_kind``, ``offer_id`` and ``items``.
    """
    long = fields.select("page_id", *[c for c in ("run_date", "url") if c in fields.columns], "property_kind",
                         "offer_id", F.inline(_items_with_position(F.col("items"))))
    return long.join(labels, ["label", "property_kind"], "left")


def _pairs(spark: SparkSession, base_dir: str, latest_only: bool = False) -> DataFrame:
    fields = page_fields(spark, base_dir)
    fields = latest_fields(fields) if latest_only else fields
    fields = fields.where(F.col("page_kind") == "detail")
    return attribute_pairs(fields, label_map(spark, base_dir))


def extract_attribute_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute item of good detail pages, with its list, position and column."""
    return _pairs(spark, base_dir).select("page_id", "offer_id", "list", "position", "label", "value",
                                          "column_name")


def attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose pages on one crawl date give different values for one attribute."""
    pairs = _pairs(spark, base_dir, latest_only=True).where(
        F.col("offer_id").isNotNull() & F.col("column_name").isNotNull() & F.col("value").isNotNull())
    grouped = pairs.groupBy("run_date", "offer_id", "column_name").agg(
        F.array_sort(F.collect_set(trim_edges(F.col("value")))).alias("values"))
    return grouped.select("run_date", "offer_id", "column_name", F.size("values").cast("bigint").alias("n_values"),
                          "values").where(F.col("n_values") >= 2)


def unmapped_attribute_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page labels the label map does not know, per property kind."""
    pairs = _pairs(spark, base_dir).where(F.col("column_name").isNull() & (trim_edges(F.col("label")) != ""))
    return pairs.groupBy("property_kind", "label").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("page_id").alias("n_pages"),
        F.min("run_date").alias("first_seen"))


APARTMENT_ATTRIBUTES = ["compartments", "comfort", "floor", "bathrooms", "kitchens", "rooms", "built_area",
                        "usable_area", "total_usable_area", "construction_year", "balconies", "garages",
                        "parking_spots", "height_code", "structure", "type"]


def pivot_listing_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide text row per (run_date, offer_id) of apartment pages, with a conflict count.

    A conditional aggregate per column does the pivot in one pass, with no
    extra job to discover labels.
    """
    pairs = _pairs(spark, base_dir, latest_only=True).where(
        (F.col("property_kind") == "apartment") & F.col("offer_id").isNotNull() & F.col("column_name").isNotNull())
    v = trim_edges(F.col("value"))
    aggs = []
    for c in APARTMENT_ATTRIBUTES:
        hit = F.when(F.col("column_name") == c, v)
        aggs += [F.min(hit).alias(c), F.max(hit).alias(f"_max_{c}")]
    wide = pairs.groupBy("run_date", "offer_id").agg(*aggs)
    n_conf = reduce(lambda a, b: a + b, [F.coalesce(F.col(c) != F.col(f"_max_{c}"), F.lit(False)).cast("int") for c in APARTMENT_ATTRIBUTES])
    return wide.select("run_date", "offer_id", *APARTMENT_ATTRIBUTES, n_conf.alias("n_conflicts"))


def floor_parts(value: Column) -> dict:
    """Floor text such as ``Etaj 10 / 12``: first digit, floor before '/', total after it."""
    slash = F.instr(value, "/")
    before = F.when(slash > 0, F.substr(value, F.lit(1), slash - 1)).otherwise(value)
    after = F.when(slash > 0, F.substr(value, slash + 1))
    return {"first_digit": first_digit(value), "floor": first_number(before), "total_floors": first_number(after)}


def floor_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct floor text with the one-digit reading and the whole-number readings."""
    pairs = extract_attribute_pairs(spark, base_dir).where(F.col("column_name") == "floor")
    values = pairs.groupBy(trim_edges(F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n_items"))
    values = values.where(F.col("value").isNotNull())
    parts = floor_parts(F.col("value"))
    return values.select("value", parts["first_digit"].alias("first_digit"), parts["floor"].alias("floor"),
                         parts["total_floors"].alias("total_floors"), "n_items")


def after_first(s: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``, null when it does not occur."""
    pos = F.instr(s, marker)
    return F.when(pos > 0, F.substr(s, pos + len(marker)))


def geo_from_frames(map_urls: Column) -> dict:
    """Offer ID and signed decimal coordinates from the joined map-frame URLs."""
    s = F.array_join(map_urls, "")
    fid = F.substring_index(after_first(s, "/id/"), "/", 1)
    number = r"^([+-]?[0-9]+\.[0-9]+)"
    lat = F.regexp_extract(after_first(s, "/lat/"), number, 1)
    lon = F.regexp_extract(after_first(s, "/lon/"), number, 1)
    return {
        "frame_id": F.when(fid.rlike("^[A-Z0-9]+$"), fid),
        "latitude": F.nullif(lat, F.lit("")).try_cast("double"),
        "longitude": F.nullif(lon, F.lit("")).try_cast("double"),
    }


def parse_geo_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer ID and coordinates read from each detail page's map frames."""
    fields = detail_fields(spark, base_dir).where(F.size("map_urls") > 0)
    g = geo_from_frames(F.col("map_urls"))
    return fields.select("page_id", F.size("map_urls").cast("int").alias("n_frames"), g["frame_id"].alias("frame_id"),
                         g["latitude"].alias("latitude"), g["longitude"].alias("longitude"))


def parse_house_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """House asking prices read from the price text by the site's scaling rule."""
    fields = detail_fields(spark, base_dir).where(F.col("property_kind") == "house")
    text = F.get(F.col("price_texts"), 0)
    return fields.select("page_id", text.alias("price_text"), scaled_usd_price(text).alias("price"))


def vat_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each good detail page flagged TVA or Fara TVA from its VAT notes."""
    fields = detail_fields(spark, base_dir)
    return fields.select("page_id", F.size("vat_notes").cast("int").alias("n_notes"),
                         vat_flag(F.col("vat_notes")).alias("vat"))


def quarantine_bad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail fetches a snapshot cannot use, with the first reason each fails."""
    pages = pages_with_runs(spark, base_dir).where(F.col("page_kind") == "detail")
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    failed = pages.where(~good).select("page_id", "run_id", "url", F.lit("failed_fetch").alias("reason"))
    fields = detail_fields(spark, base_dir)
    has_id = F.exists("offer_ids", lambda x: trim_edges(x) != "")
    apt_price = F.exists("price_attrs", lambda x: read_double(x).isNotNull())
    house_price = F.exists("price_texts", lambda x: x.rlike("USD[0-9]"))
    has_price = F.when(F.col("property_kind") == "house", house_price).otherwise(apt_price)
    reason = (F.when(~has_id, "no_offer_id").when(~has_price, "no_price")
              .when(F.size("items") == 0, "no_attributes"))
    bad = fields.select("page_id", "run_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())
    return failed.unionByName(bad)


def ids_from_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listing URLs with their offer-ID match count and the ID when unique."""
    h_urls = apartment_history(spark, base_dir).where(F.col("website").isNotNull()).select(F.col("website").alias("url"))
    page_urls = read_table(spark, base_dir, "listing_pages").where(F.col("page_kind") == "detail").select("url")
    urls = h_urls.union(page_urls).distinct()
    return urls.select("url", id_match_count(F.col("url")).cast("int").alias("n_matches"),
                       id_from_url(F.col("url")).alias("offer_id"))


# --- snapshots from pages -----------------------------------------------------

# Conversion of each mapped attribute column: first digit run as int or double,
# the floor rule, or trimmed text.
APARTMENT_SPEC = {
    "compartments": "text", "comfort": "text", "floor": "floor", "bathrooms": "int", "kitchens": "int",
    "rooms": "int", "built_area": "double", "usable_area": "double", "total_usable_area": "double",
    "construction_year": "int", "balconies": "int", "garages": "int", "parking_spots": "int",
    "height_code": "text", "structure": "text", "type": "text",
}
HOUSE_SPEC = {
    "bathrooms": "int", "balconies": "int", "kitchens": "int", "rooms": "int", "terraces": "int",
    "footprint_area": "double", "developed_area": "double", "terraces_area": "double", "usable_area": "double",
    "construction_year": "int", "street_front": "text", "roof_cover": "text", "fronts": "int", "garages": "int",
    "parking_spots": "int", "height_code": "text", "structure": "text", "land_area": "text",
}
APARTMENT_SNAPSHOT_COLUMNS = ["id", "title", "snapshot_date", *APARTMENT_SPEC, "price", "vat", "website",
                              "total_price", "latitude", "longitude"]
HOUSE_SNAPSHOT_COLUMNS = ["id", "title", "snapshot_date", *HOUSE_SPEC, "price", "vat", "website", "total_price",
                          "latitude", "longitude", "type"]


def _convert(value: Column, kind: str) -> Column:
    if kind == "int":
        return first_number(value, "int")
    if kind == "double":
        return first_number(value, "double")
    if kind == "floor":
        return floor_parts(value)["floor"]
    t = trim_edges(value)
    return F.when(t != "", t)


def _mapped_to(mapped: Column, column: str) -> Column:
    return F.filter(mapped, lambda m: m["column_name"] == column)


def _converter(kind: str):
    return lambda m: _convert(m["value"], kind)


def snapshot_pages(fields: DataFrame, property_kind: str, run_date=None) -> DataFrame:
    """Latest parsed detail fetches of one kind that an index page of the same date links to."""
    fields = fields.where(F.col("property_kind") == property_kind)
    if run_date is not None:
        fields = fields.where(F.col("run_date") == F.lit(run_date))
    latest = latest_fields(fields)
    links = index_links(latest).select("run_date", "url")
    return latest.where(F.col("page_kind") == "detail").join(links, ["run_date", "url"], "left_semi")


def snapshot_rows(fields: DataFrame, labels: DataFrame, property_kind: str) -> tuple[DataFrame, DataFrame]:
    """The dated snapshot of one kind from parsed pages, and a report of ids whose pages disagree.

    Page-level values are computed first; then one aggregate per
    (id, snapshot_date) takes each column's smallest non-null value.
    """
    spec = APARTMENT_SPEC if property_kind == "apartment" else HOUSE_SPEC
    fields = fields.where(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""))
    kind_labels = labels.where(F.col("property_kind") == property_kind).select("label", "column_name")
    label_array = kind_labels.collect()
    label_to_col = {r["label"]: r["column_name"] for r in label_array}
    mapping = F.create_map(*[F.lit(x) for kv in label_to_col.items() for x in kv]) if label_to_col else None

    def item_column(x):
        return F.try_element_at(mapping, x["label"]) if mapping is not None else F.lit(None).cast("string")

    mapped = F.transform(F.col("items"), lambda x: F.struct(item_column(x).alias("column_name"),
                                                            x["value"].alias("value")))
    if property_kind == "apartment":
        price = F.array_min(F.transform("price_attrs", lambda x: read_double(x)))
    else:
        price = scaled_usd_price(F.get(F.col("price_texts"), 0))
    frames = F.array_join(F.col("map_urls"), " ")
    coord = r"/{}/([+-]?[0-9]+\.[0-9]+)"
    geo = {name: F.nullif(F.regexp_extract(frames, coord.format(seg), 1), F.lit("")).try_cast("double")
           for name, seg in (("latitude", "lat"), ("longitude", "lon"))}
    page = fields.select(
        F.col("offer_id").alias("id"), F.col("run_date").alias("snapshot_date"),
        F.when(trim_edges(F.get(F.col("titles"), 0)) != "", trim_edges(F.get(F.col("titles"), 0))).alias("title"),
        *[F.array_min(F.transform(_mapped_to(mapped, c), _converter(k))).alias(c) for c, k in spec.items()],
        price.alias("price"), vat_flag(F.col("vat_notes")).alias("vat"), F.col("url").alias("website"),
        geo["latitude"].alias("latitude"), geo["longitude"].alias("longitude"),
        *[F.array_sort(F.array_distinct(F.transform(_mapped_to(mapped, c), lambda m: trim_edges(m["value"]))))
          .alias(f"_v_{c}") for c in spec],
    ).withColumn("total_price", F.when(F.col("vat") == "TVA", F.col("price") * 1.19).otherwise(F.col("price")))
    value_cols = ["title", *spec, "price", "vat", "website", "total_price", "latitude", "longitude"]
    grouped = page.groupBy("id", "snapshot_date").agg(
        *[F.min(c).alias(c) for c in value_cols],
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"_v_{c}")))).alias(f"_v_{c}") for c in spec],
    )
    conflicts = grouped.select("id", "snapshot_date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_v_{c}").alias("values")) for c in spec])))
    conflicts = conflicts.where(F.size("values") >= 2)
    if property_kind == "house":
        grouped = grouped.withColumn("type", F.lit(presets.HOUSE_TYPE_CONSTANT))
        cols = HOUSE_SNAPSHOT_COLUMNS
    else:
        cols = APARTMENT_SNAPSHOT_COLUMNS
    return grouped.select(*cols), conflicts


def snapshot_from_pages(spark: SparkSession, base_dir: str, property_kind: str, run_date=None) -> DataFrame:
    """The snapshot rows of each crawl date (or of ``run_date``), not yet stored."""
    pages = snapshot_pages(page_fields(spark, base_dir), property_kind, run_date)
    return snapshot_rows(pages, label_map(spark, base_dir), property_kind)[0]


def build_snapshot(spark: SparkSession, base_dir: str, property_kind: str, run_date=None,
                   output_path: str | None = None) -> DataFrame:
    rows = snapshot_from_pages(spark, base_dir, property_kind, run_date)
    if output_path is None:
        return write_tables({"snapshots": rows}, scratch_path(spark, f"{property_kind}-snapshots"))["snapshots"]
    write_partitions(rows, output_path)
    return rows


def build_apartment_snapshot(spark: SparkSession, base_dir: str, run_date=None,
                             output_path: str | None = None) -> DataFrame:
    """The dated 25-column apartment snapshot of each crawl date (or of ``run_date``).

    Each date is written as its own partition, to ``output_path`` or else to a
    new work folder; a rerun of a date replaces only that partition. A restarted run's pages merge with
    the stopped run's because pages are keyed by run date, not run.
    """
    return build_snapshot(spark, base_dir, "apartment", run_date, output_path)


def apartment_snapshot_conflicts(spark: SparkSession, base_dir: str, run_date=None) -> DataFrame:
    """Ids seen on several pages of one date with conflicting attribute values."""
    pages = snapshot_pages(page_fields(spark, base_dir), "apartment", run_date)
    return snapshot_rows(pages, label_map(spark, base_dir), "apartment")[1]


def build_house_snapshot(spark: SparkSession, base_dir: str, run_date=None,
                         output_path: str | None = None) -> DataFrame:
    """The dated 28-column house snapshot of each crawl date (or of ``run_date``)."""
    return build_snapshot(spark, base_dir, "house", run_date, output_path)


# --- DuckDB statements of the same results, used by the tests ---
# DuckDB has no HTML parser; the link query below reads the anchor markup with
# a regular expression, which is enough for the site's generated index pages.

_GOOD = "p.http_status = 200 AND p.html IS NOT NULL"

LATEST_PAGE_FETCH_SQL = f"""
SELECT url, run_date, page_id, run_id, page_kind, fetched_at, html FROM (
  SELECT p.*, r.run_date, row_number() OVER (PARTITION BY p.url, r.run_date
                                              ORDER BY p.fetched_at DESC, p.page_id DESC) AS rn
  FROM listing_pages p JOIN crawl_runs r USING (run_id) WHERE {_GOOD}) WHERE rn = 1"""
INDEX_PAGE_COVERAGE_SQL = f"""
WITH plan AS (SELECT property_kind, run_date, max(max_pages) AS n, min(url_prefix) AS prefix
              FROM crawl_runs GROUP BY ALL),
expected AS (SELECT property_kind, run_date, CAST(i AS INTEGER) AS page_no, prefix || CAST(i AS VARCHAR) AS url
             FROM plan, range(1, 1 + 1000000) t(i) WHERE i <= n),
good AS (SELECT DISTINCT r.property_kind, r.run_date, p.url FROM listing_pages p JOIN crawl_runs r USING (run_id)
         WHERE p.page_kind = 'index' AND {_GOOD})
SELECT e.* FROM expected e ANTI JOIN good g USING (property_kind, run_date, url)"""
IDS_FROM_URLS_SQL = f"""
WITH h AS ({S.APARTMENT_HISTORY_SQL}),
u AS (SELECT website AS url FROM h WHERE website IS NOT NULL
      UNION SELECT url FROM listing_pages WHERE page_kind = 'detail')
SELECT url, CAST(len(regexp_extract_all(url, 'X[A-Z0-9]+')) AS INTEGER) AS n,
       CASE WHEN len(regexp_extract_all(url, 'X[A-Z0-9]+')) = 1 THEN regexp_extract(url, 'X[A-Z0-9]+') END FROM u"""
EXTRACT_INDEX_LINKS_SQL = f"""
SELECT DISTINCT run_date, property_kind, replace(l, '&amp;', '&') FROM (
  SELECT r.run_date, r.property_kind,
         unnest(regexp_extract_all(p.html, '<a itemprop="name" href="([^"]*)"', 1)) AS l
  FROM listing_pages p JOIN crawl_runs r USING (run_id) WHERE p.page_kind = 'index' AND {_GOOD})"""

# Output columns named as the job names them.
LATEST_PAGE_FETCH_SQL = S.sql_named(LATEST_PAGE_FETCH_SQL, [
    'url', 'run_date', 'page_id', 'run_id', 'page_kind', 'fetched_at', 'html'
])
INDEX_PAGE_COVERAGE_SQL = S.sql_named(INDEX_PAGE_COVERAGE_SQL, ['property_kind', 'run_date', 'page_no', 'url'])
IDS_FROM_URLS_SQL = S.sql_named(IDS_FROM_URLS_SQL, ['url', 'n_matches', 'offer_id'])
EXTRACT_INDEX_LINKS_SQL = S.sql_named(EXTRACT_INDEX_LINKS_SQL, ['run_date', 'property_kind', 'url'])
