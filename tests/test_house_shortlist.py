"""The house shortlist against a plain recomputation over the collected history and links."""

import datetime as dt
import re

from pyspark.sql import functions as F

from casaflow import presets
from casaflow.plans import crawl, market
from casaflow.plans.history import house_history


def test_house_shortlist_equals_recomputation(spark, base_dir):
    day = dt.date(2020, 9, 29)
    links = [r.url for r in crawl.extract_index_links(spark, base_dir).where("property_kind = 'house'").collect() if r.run_date == day]
    expected = set()
    for h in house_history(spark, base_dir).collect():
        if h.snapshot_date != day or None in (h.usable_area, h.construction_year, h.total_price, h.land_area):
            continue
        number = re.search("[0-9]+", h.land_area)
        land = float(number[0]) * (100 if "ari" in h.land_area.lower() else 1) if number else 0
        if h.usable_area <= 60 or h.construction_year <= 2010 or land <= 0:
            continue
        expected |= {(h.id, h.rooms, h.bathrooms, land, h.usable_area, h.construction_year, h.total_price, h.total_price / h.usable_area, url)
                     for url in set(links) if re.findall("X[A-Z0-9]+", url) == [h.id] and not any(x in url for x in presets.EXCLUDED_LOCALITIES)}
    found = market.house_shortlist(spark, base_dir).orderBy("position").collect()
    assert expected and {tuple(r)[1:] for r in found} == expected
    assert [r.position for r in found] == list(range(1, len(expected) + 1))
    assert [r.price_per_sqm for r in found] == sorted(r[7] for r in expected)
    dearest = max(r.total_price for r in found)
    assert all(r.total_price < dearest for r in market.house_shortlist(spark, base_dir, max_total_price=dearest).collect())


def test_land_area_reads_ares_and_square_metres(spark):
    rows = spark.createDataFrame([("12 ari",), ("850 mp",), ("5 ARI",), ("teren",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(market.land_area_sqm(F.col("t"))).collect()] == [1200.0, 850.0, 500.0, None, None, None]
