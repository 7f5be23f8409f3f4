"""Listing histories over the weekly snapshots.

The weekly panel is first reduced to one row per (id, snapshot_date) with
partial aggregation, which also collapses a hot ID's many unit rows into one
row per week. Per-listing windows then see at most one row per week, so no
group grows with the data. The list of snapshot dates is tiny (one per week)
and is indexed once and broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.operators.joins import broadcast_if_small


def dated(h: DataFrame) -> DataFrame:
    return h.where(F.col("snapshot_date").isNotNull())


def week_index(h: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their 0-based order ``week_no``."""
    dates = dated(h).select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return broadcast_if_small(dates.withColumn("week_no", (F.row_number().over(w) - 1).cast("int")), 100_000)


def weekly_listing_rows(h: DataFrame) -> DataFrame:
    """One row per (id, snapshot_date): rows, smallest total price and website."""
    return dated(h).groupBy("id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("total_price").alias("week_price"),
        F.min("website").alias("week_website"),
    )


def listing_lifetimes(h: DataFrame) -> DataFrame:
    """Per id: first and last week, weeks seen and weeks missing in between."""
    weeks = week_index(h)
    per_id = (
        weekly_listing_rows(h).join(weeks, "snapshot_date")
        .groupBy("id")
        .agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
             F.count(F.lit(1)).cast("int").alias("weeks_seen"),
             F.min("week_no").alias("_first_no"), F.max("week_no").alias("_last_no"))
    )
    absent = (F.col("_last_no") - F.col("_first_no") + 1 - F.col("weeks_seen")).cast("int")
    return per_id.select("id", "first_seen", "last_seen", "weeks_seen", absent.alias("weeks_absent"))


def weekly_churn(h: DataFrame) -> DataFrame:
    """Per snapshot date: active ids, ids new since the previous date, ids gone since it."""
    weeks = week_index(h)
    pairs = dated(h).select("id", "snapshot_date").distinct().join(weeks, "snapshot_date").select("id", "week_no")
    prev = pairs.select("id", (F.col("week_no") + 1).alias("week_no"), F.lit(True).alias("_was"))
    cur = pairs.withColumn("_is", F.lit(True))
    both = cur.join(prev, ["id", "week_no"], "full")
    per_week = both.groupBy("week_no").agg(
        F.count_if(F.col("_is")).alias("n_active"),
        F.count_if(F.col("_is") & F.col("_was").isNull()).alias("n_new"),
        F.count_if(F.col("_was") & F.col("_is").isNull()).alias("n_removed"),
    )
    return weeks.join(per_week, "week_no").select(
        "snapshot_date", "n_active", "n_new", "n_removed"
    )


def price_change_events(h: DataFrame) -> DataFrame:
    """Each change of a listing's weekly price between neighbouring priced weeks."""
    priced = weekly_listing_rows(h).where(F.col("week_price").isNotNull())
    w = Window.partitionBy("id").orderBy("snapshot_date")
    with_prev = priced.select(
        "id", F.col("snapshot_date").alias("to_date"), F.col("week_price").alias("new_price"),
        F.lag("snapshot_date").over(w).alias("from_date"), F.lag("week_price").over(w).alias("old_price"),
    )
    change = F.when(F.col("old_price") != 0,
                    (F.col("new_price") - F.col("old_price")) / F.col("old_price") * 100)
    return with_prev.where(F.col("from_date").isNotNull() & (F.col("old_price") != F.col("new_price"))).select(
        "id", "from_date", "to_date", "old_price", "new_price", change.alias("change_pct")
    )


def price_periods(h: DataFrame) -> DataFrame:
    """Validity periods of each listing's weekly price (null equal to null)."""
    weeks = weekly_listing_rows(h)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    changed = ~F.lag("week_price").over(w).eqNullSafe(F.col("week_price"))
    starts = weeks.withColumn("_start", F.coalesce(changed, F.lit(True)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("id", "_run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.first("week_price", ignorenulls=True).alias("total_price"),
    )
    last = Window.partitionBy("id")
    return periods.withColumn("is_current", F.col("_run") == F.max("_run").over(last)).select(
        "id", "valid_from", "valid_to", "total_price", "is_current"
    )


# --- current listings -------------------------------------------------------

CURRENT_STATE_SCHEMA = (
    "id string, first_seen date, last_seen date, seen_dates array<date>, "
    "latest_total_price double, latest_website string"
)


def week_state(h: DataFrame) -> DataFrame:
    """Current-state rows for the weeks in ``h`` (one row per id), before merging."""
    return state_from_weekly(weekly_listing_rows(h))


def state_from_weekly(weekly: DataFrame) -> DataFrame:
    """Current-state rows from one-row-per-(id, week) summaries."""
    return weekly.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.array_sort(F.collect_set("snapshot_date")).alias("seen_dates"),
        F.max_by(F.struct("week_price", "week_website"), "snapshot_date").alias("_latest"),
    ).select("id", "first_seen", "last_seen", "seen_dates",
             F.col("_latest.week_price").alias("latest_total_price"),
             F.col("_latest.week_website").alias("latest_website"))


def merge_state(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert ``update`` into ``current``, both keyed by id.

    The merge is commutative and idempotent: dates are a set, first and last
    seen are a min and a max, and the latest price and website come from the
    later last_seen (the smaller value on the same date). Weeks can be merged
    in any order, and a rerun of a week changes nothing.
    """
    a, b = current.alias("a"), update.alias("b")
    j = a.join(b, "id", "full")
    la, lb = F.col("a.last_seen"), F.col("b.last_seen")

    def pick(col):
        va, vb = F.col(f"a.{col}"), F.col(f"b.{col}")
        return (F.when(lb.isNull(), va).when(la.isNull(), vb).when(la > lb, va).when(lb > la, vb)
                .otherwise(F.least(va, vb)))

    return j.select(
        "id",
        F.least("a.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("a.last_seen", "b.last_seen").alias("last_seen"),
        F.array_sort(F.array_union(F.coalesce("a.seen_dates", F.array().cast("array<date>")),
                                   F.coalesce("b.seen_dates", F.array().cast("array<date>")))).alias("seen_dates"),
        pick("latest_total_price").alias("latest_total_price"),
        pick("latest_website").alias("latest_website"),
    )


def current_view(state: DataFrame) -> DataFrame:
    """The published current-listings table: active when seen on the latest date."""
    latest = state.agg(F.max("last_seen")).first()[0]
    return state.select(
        "id", "first_seen", "last_seen", F.size("seen_dates").cast("int").alias("weeks_seen"),
        F.coalesce(F.col("last_seen") == F.lit(latest), F.lit(False)).alias("is_active"),
        "latest_total_price", "latest_website",
    )


def current_listings(h: DataFrame) -> DataFrame:
    """One current-state row per listing over the whole history."""
    return current_view(week_state(h))


# --- price periods, merged week by week ---------------------------------------

PERIOD_SCHEMA = "id string, valid_from date, valid_to date, total_price double, is_current boolean"


def merge_price_week(periods: DataFrame, week: DataFrame) -> DataFrame:
    """Merge one new week's prices into stored validity periods.

    ``week`` holds the rows of one snapshot date later than every stored
    date. A listing whose week price equals its current period's price
    (null equal to null) extends that period; a changed price closes it and
    opens a new one; a new listing opens its first period; absent listings
    keep their periods. Only current periods take part in the join, so the
    work per week is bounded by the live listings. The result is
    hash-partitioned by id, which is what next week's join needs, so the
    partition count stays fixed however many weeks are merged.
    """
    prices = weekly_listing_rows(week).select("id", F.col("snapshot_date").alias("d"),
                                              F.col("week_price").alias("p"))
    current = periods.where("is_current")
    closed = periods.where("NOT is_current")
    j = current.join(prices, "id", "full")
    same = F.col("valid_from").isNotNull() & F.col("d").isNotNull() & F.col("total_price").eqNullSafe(F.col("p"))
    extended = j.where(same).select("id", "valid_from", F.col("d").alias("valid_to"), "total_price",
                                    F.lit(True).alias("is_current"))
    untouched = j.where(F.col("d").isNull()).select("id", "valid_from", "valid_to", "total_price", "is_current")
    changed = j.where(F.col("valid_from").isNotNull() & F.col("d").isNotNull() & ~same)
    now_closed = changed.select("id", "valid_from", "valid_to", "total_price", F.lit(False).alias("is_current"))
    opened = j.where(F.col("d").isNotNull() & ~same).select(
        "id", F.col("d").alias("valid_from"), F.col("d").alias("valid_to"), F.col("p").alias("total_price"),
        F.lit(True).alias("is_current"))
    merged = closed.unionByName(extended).unionByName(untouched).unionByName(now_closed).unionByName(opened)
    return merged.repartition("id")
