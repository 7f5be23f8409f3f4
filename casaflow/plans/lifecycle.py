"""How long listings stay on offer, and which ones come back under another ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casaflow.operators.joins import broadcast_if_small
from casaflow.plans.history import apartment_history, union_property_histories
from casaflow.sources import snapshots as S
from casaflow.sources.tables import read_table

#: What tells one flat from another, whatever its offer ID.
FINGERPRINT = ["latitude", "longitude", "rooms", "usable_area", "floor"]


def relists(rows: DataFrame) -> DataFrame:
    """IDs whose flat was offered before under other IDs, all of them gone by then.

    Of the other IDs that share a fingerprint and were first seen earlier, the last to leave is the one
    replaced (ties: the smallest ID); if it was still online when the new ID appeared, that is no relist.
    IDs are first reduced to the last to leave per fingerprint and first date, so a fingerprint that very
    many IDs share has one row a week in its window.
    """
    seen = rows.where(F.col("id").isNotNull() & F.col("snapshot_date").isNotNull())
    spans = seen.groupBy("id").agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))
    flats = seen.dropna(subset=FINGERPRINT).select("id", *FINGERPRINT).distinct().join(spans, "id")
    latest_first = F.struct((-F.unix_date("last_seen")).alias("order"), "id", "last_seen")
    starts = flats.groupBy(*FINGERPRINT, "first_seen").agg(F.min(latest_first).alias("last_to_leave"))
    earlier = Window.partitionBy(*FINGERPRINT).orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    forerunners = (starts.select(*FINGERPRINT, "first_seen", F.min("last_to_leave").over(earlier).alias("forerunner"))
                   .where(F.col("forerunner").isNotNull()))
    found = (flats.select("id", *FINGERPRINT, "first_seen").join(forerunners, [*FINGERPRINT, "first_seen"])
             .groupBy("id", "first_seen").agg(F.min("forerunner").alias("forerunner")))
    gap = F.datediff("first_seen", "forerunner.last_seen")
    return found.where(gap > 0).select(
        "id", "first_seen", F.col("forerunner.id").alias("previous_id"), F.col("forerunner.last_seen").alias("previous_last_seen"),
        F.floor(gap / 7).cast("int").alias("gap_weeks"))


def listing_relists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartments that left the market and came back under a new offer ID, over the archive and the history."""
    columns = ["id", "snapshot_date", *FINGERPRINT]
    archive = S.apartment_history(read_table(spark, base_dir, "apartment_archive_rows"))
    return relists(apartment_history(spark, base_dir).select(*columns).unionByName(archive.select(*columns)))


def survival(rows: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of listings still on offer after so many weeks.

    ``rows`` has property_kind, id and snapshot_date. A listing of a kind's latest week is still online, so
    it counts as at risk but never as left. Those of the first week are left out: their start is unknown.
    """
    seen = rows.where(F.col("id").isNotNull() & F.col("snapshot_date").isNotNull())
    by_date = Window.partitionBy("property_kind").orderBy("snapshot_date")
    dates = (seen.select("property_kind", "snapshot_date").distinct().withColumn("number", F.row_number().over(by_date))
             .withColumn("latest", F.max("number").over(Window.partitionBy("property_kind"))))
    spans = (seen.join(broadcast_if_small(dates, 100_000), ["property_kind", "snapshot_date"]).groupBy("property_kind", "id")
             .agg(F.min("number").alias("start"), F.max("number").alias("end"), F.first("latest").alias("latest")))
    online = F.col("end") == F.col("latest")
    lengths = (spans.where(F.col("start") > 1).groupBy("property_kind", (F.col("end") - F.col("start") + 1).alias("weeks"))
               .agg(F.count_if(~online).alias("n_left"), F.count_if(online).alias("n_online")))
    longest_first = Window.partitionBy("property_kind").orderBy(F.col("weeks").desc())
    at_risk = lengths.withColumn("n_at_risk", F.sum(F.col("n_left") + F.col("n_online")).over(longest_first))
    up_to_here = Window.partitionBy("property_kind").orderBy("weeks")
    return at_risk.select("property_kind", "weeks", "n_at_risk", "n_left", "n_online",
                          F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(up_to_here).alias("share_remaining"))


def time_on_market_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long apartments and houses stay on offer, see ``survival``."""
    return survival(union_property_histories(spark, base_dir))
