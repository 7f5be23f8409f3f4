"""Stored crawl pages: good fetches, crawl-run context and field extraction.

``extract_fields`` is the one Python stage of the page jobs: a
``mapInArrow`` pass that parses each page once and returns every field as an
array column. Everything after it is built-in Column work, so filter and
project pages *before* calling it (pushdown does not cross the Python stage).
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casaflow.sources import html_fields
from casaflow.operators.joins import broadcast_if_small

cloudpickle.register_pickle_by_value(html_fields)

ITEM_TYPE = "array<struct<list:string,label:string,value:string>>"


def good_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and stored HTML."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def with_run(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages with the run date and property kind of the run that fetched them."""
    run_info = runs.select("run_id", "run_date", "property_kind")
    return pages.join(broadcast_if_small(run_info, 1_000_000), "run_id")


def latest_fetch(pages: DataFrame) -> DataFrame:
    """One row per (url, run_date): the latest fetch, ties to the larger page_id.

    The rank-one filter lets Spark keep only each map task's best row per key
    before the shuffle (WindowGroupLimit), so refetches cost little.
    """
    w = Window.partitionBy("url", "run_date").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def extract_fields(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``html`` of each row once into field arrays.

    Output columns: the ``keep`` columns (default ``page_id``), ``offer_id``
    (first offer ID text, stripped; null when absent), the raw arrays
    ``offer_ids``, ``titles``, ``price_attrs``, ``price_texts``,
    ``vat_notes``, ``map_urls``, ``links`` (hrefs of ``itemprop=name``
    elements), and ``items`` as ``(list, label, value)`` structs in page
    order. Malformed pages yield whatever could be read, never an error.
    """
    keep = keep or ["page_id"]
    keep_fields = [pages.schema[c] for c in keep]
    out_schema = T.StructType(
        keep_fields
        + [T.StructField("offer_id", T.StringType())]
        + [T.StructField(f, T.ArrayType(T.StringType())) for f in html_fields.ARRAYS]
    )

    parsed = pages.select(*keep, "html").mapInArrow(partial(html_fields.parse_batches, keep=keep), out_schema)
    items = F.arrays_zip("item_lists", "item_labels", "item_values").cast(ITEM_TYPE)
    return parsed.withColumn("items", items).drop("item_lists", "item_labels", "item_values")
