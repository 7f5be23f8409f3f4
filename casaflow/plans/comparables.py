"""What comparable apartments nearby cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators.nearest import nearest_points
from casaflow.plans.history import apartment_history
from casaflow.sources import snapshots as S


def offers_on_sale(h: DataFrame) -> DataFrame:
    """The latest snapshot's offers with a place, an area and a price: one row per id, its cheapest per m².

    Ties go to the smallest latitude, longitude and number of rooms.
    """
    latest = h.agg(F.max("snapshot_date")).first()[0]
    rows = h.where((F.col("snapshot_date") == F.lit(latest)) & F.col("id").isNotNull() & F.col("rooms").isNotNull()
                   & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                   & (F.col("usable_area") > 0) & (F.col("total_price") > 0))
    row = F.struct((F.col("total_price") / F.col("usable_area")).alias("price_per_sqm"), "latitude", "longitude", "rooms")
    return rows.groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*")


def compare_with_nearest(offers: DataFrame, k: int = 10) -> DataFrame:
    """Each offer with the k nearest others of equal room count, their median price per m² and its own gap to it.

    ``offers`` has one row per id with price_per_sqm, latitude, longitude and rooms. Without others of equal
    room count, the list is empty and the median and the gap are null.
    """
    near = nearest_points(offers, "rooms", k, ["price_per_sqm"])
    prices = F.array_sort(F.transform("nearest", lambda o: o["price_per_sqm"]))
    n = F.size("prices")
    middle = (F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) / 2
    found = near.withColumn("prices", prices).select(
        "id", F.transform("nearest", lambda o: o["id"]).alias("comparables"), F.when(n > 0, middle).alias("median_price_per_sqm"))
    gap = (F.col("price_per_sqm") - F.col("median_price_per_sqm")) / F.col("median_price_per_sqm") * 100
    return offers.join(found, "id").select("id", "rooms", "price_per_sqm", "comparables", "median_price_per_sqm", gap.alias("gap_pct"))


def nearest_comparables(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Whether each apartment now on offer is dear or cheap per m² for its surroundings."""
    return compare_with_nearest(offers_on_sale(apartment_history(spark, base_dir)), k)


NEAREST_COMPARABLES_SQL = S.with_history("""
, last AS (SELECT * FROM h WHERE snapshot_date = (SELECT max(snapshot_date) FROM h) AND id IS NOT NULL AND rooms IS NOT NULL
           AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND usable_area > 0 AND total_price > 0),
o AS (SELECT id, rooms, latitude, longitude, total_price / usable_area AS p FROM last
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY total_price / usable_area, latitude, longitude, rooms) = 1),
d AS (SELECT a.id, b.id AS other, b.p, round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS metres
      FROM o a JOIN o b ON a.rooms = b.rooms AND a.id <> b.id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, other) <= 10),
g AS (SELECT id, list(other ORDER BY metres, other) AS others, median(p) AS m FROM n GROUP BY id)
SELECT o.id, o.rooms, o.p AS price_per_sqm, coalesce(g.others, []) AS comparables, g.m AS median_price_per_sqm,
       (o.p - g.m) / g.m * 100 AS gap_pct FROM o LEFT JOIN g USING (id)""")
