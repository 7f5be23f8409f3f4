"""Apartments worth a look for buyers without fixed limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions import first_number
from casaflow.operators.fronts import trade_offs
from casaflow.plans.cleaning import CLEAN_BOUNDED_LISTINGS_SQL, bounded_clean
from casaflow.plans.history import apartment_history
from casaflow.sources import snapshots as S

COLUMNS = ["snapshot_date", "id", "total_price", "usable_area", "construction_year", "on_top_floors"]
TOP_FLOORS = 3


def unbeaten_offers(cleaned: DataFrame) -> DataFrame:
    """Offers that no other one of the same week beats on price, area, age and floor.

    To beat an offer, another one must be no dearer, no smaller and no older, be on the top floors if the offer
    is, and better in at least one of these. Offers equal in all four stay together.
    """
    offers = cleaned.where(F.col("id").isNotNull()).select(
        "snapshot_date", "id", "total_price", F.coalesce("usable_area", "built_area").alias("usable_area"), "construction_year",
        (first_number(F.col("height_code")) - F.col("floor") < TOP_FLOORS).alias("on_top_floors"))
    offers = offers.where((F.col("total_price") > 0) & (F.col("usable_area") > 0)).dropna().distinct()
    best = trade_offs(offers, "snapshot_date", "total_price", "usable_area", ["construction_year", "on_top_floors"])
    return offers.join(best, [c for c in COLUMNS if c != "id"], "left_semi").select(*COLUMNS)


def best_trade_offs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's apartments that no other one beats on price, area, age and floor."""
    return unbeaten_offers(bounded_clean(apartment_history(spark, base_dir)))


BEST_TRADE_OFFS_SQL = f"""
WITH c AS ({CLEAN_BOUNDED_LISTINGS_SQL}),
o AS (SELECT DISTINCT snapshot_date, id, total_price, coalesce(usable_area, built_area) AS usable_area, construction_year,
        {S.sql_first_number('height_code')} - floor < {TOP_FLOORS} AS on_top_floors FROM c WHERE id IS NOT NULL),
p AS (SELECT * FROM o WHERE snapshot_date IS NOT NULL AND total_price > 0 AND usable_area > 0
        AND construction_year IS NOT NULL AND on_top_floors IS NOT NULL)
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = p.snapshot_date
  AND q.total_price <= p.total_price AND q.usable_area >= p.usable_area AND q.construction_year >= p.construction_year
  AND q.on_top_floors >= p.on_top_floors
  AND (q.total_price < p.total_price OR q.usable_area > p.usable_area OR q.construction_year > p.construction_year
       OR q.on_top_floors > p.on_top_floors))"""
