"""The stored state of all listings, into which any week can be merged, again or late.

A listing has one row with its weeks: date, smallest price and smallest link. Merging a week takes its old entry
out of every listing and puts the new one in, so the state depends on the weeks alone, not on when and how often
they were merged. First and last date, price periods and the rest follow from each row by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.operators.history import price_periods

WEEKS = "array<struct<snapshot_date:date,total_price:double,website:string>>"
STATE_SCHEMA = f"id string, weeks {WEEKS}"


def weekly_entries(rows: DataFrame) -> DataFrame:
    """One row per listing with the weeks it has in ``rows``; rows without id or date don't count.

    A week's price is the smallest of its rows, to the cent. Rows are reduced to one per listing and week
    before any listing is put together, so an ID on very many rows is no large group.
    """
    weeks = rows.where(F.col("id").isNotNull() & F.col("snapshot_date").isNotNull()).groupBy("id", "snapshot_date").agg(
        F.round(F.min("total_price"), 2).alias("total_price"), F.min("website").alias("website"))
    return weeks.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "total_price", "website"))).alias("weeks"))


def merge_weeks(state: DataFrame, rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Replace the weeks ``dates`` of all listings by those in ``rows``.

    ``touched`` marks the listings that had or have one of these weeks. Listings without any week are dropped.
    """
    replaced = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    none = F.array().cast(WEEKS)
    joined = state.join(weekly_entries(rows).withColumnRenamed("weeks", "new"), "id", "full")
    kept = F.filter(F.coalesce("weeks", none), lambda w: ~F.array_contains(replaced, w["snapshot_date"]))
    touched = F.col("new").isNotNull() | (F.size("kept") < F.size(F.coalesce("weeks", none)))
    merged = joined.withColumn("kept", kept).select(
        "id", F.array_sort(F.concat("kept", F.coalesce("new", none))).alias("weeks"), touched.alias("touched"))
    return merged.where(F.size("weeks") > 0)


def merge_periods(periods: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored price periods with those of the touched listings made anew; all others stay as they are."""
    weeks = merged.where("touched").select("id", F.inline("weeks"))
    return periods.join(merged.where("NOT touched").select("id"), "id", "left_semi").unionByName(price_periods(weeks))


def _last(name: str) -> Column:
    return F.element_at("weeks", -1)[name]


def current_listings(state: DataFrame) -> DataFrame:
    """One row per listing: when it was seen, whether it is on offer now, its price and since when it has it."""
    latest = state.agg(F.max(_last("snapshot_date"))).first()[0]
    other_price = F.filter("weeks", lambda w: ~w["total_price"].eqNullSafe(_last("total_price")))
    before = F.coalesce(F.array_max(F.transform(other_price, lambda w: w["snapshot_date"])), F.date_sub(F.element_at("weeks", 1)["snapshot_date"], 1))
    since = F.filter("weeks", lambda w: w["snapshot_date"] > F.col("before"))
    rows = state.withColumn("before", before)
    return rows.select(
        "id", F.get("weeks", F.lit(0))["snapshot_date"].alias("first_seen"), _last("snapshot_date").alias("last_seen"),
        F.size("weeks").alias("weeks_seen"), (_last("snapshot_date") == F.lit(latest)).alias("is_active"),
        _last("total_price").alias("total_price"), F.get(since, F.lit(0))["snapshot_date"].alias("price_since"), _last("website").alias("website"))
