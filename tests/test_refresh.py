"""The weekly refreshes: weeks skipped, late and repeated give what one full rebuild gives."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from casaflow.operators import listing_state as L
from casaflow.operators.history import PERIOD_SCHEMA
from casaflow.plans import refresh
from casaflow.plans.crawl import build_house_snapshot
from casaflow.plans.history import house_history

from .conftest import rows_of_spark

START = dt.date(2020, 7, 7)
ROWS = "id string, snapshot_date date, total_price double, website string"


def plain_listings(rows) -> list[tuple]:
    """Current listings by definition, from (id, date, price, website) rows."""
    weeks = defaultdict(lambda: defaultdict(list))
    for id_, day, price, site in rows:
        if id_ is not None and day is not None:
            weeks[id_][day].append((price, site))
    latest = max((max(own) for own in weeks.values()), default=None)
    found = []
    for id_, own in weeks.items():
        price = {d: min((round(p, 2) for p, _ in r if p is not None), default=None) for d, r in own.items()}
        days = sorted(own)
        since = days[-1]
        for day in reversed(days):
            if price[day] != price[days[-1]]:
                break
            since = day
        site = min((s for _, s in own[days[-1]] if s is not None), default=None)
        found.append((id_, days[0], days[-1], len(days), days[-1] == latest, price[days[-1]], since, site))
    return sorted(found)


def plain_periods(rows) -> list[tuple]:
    weeks = defaultdict(lambda: defaultdict(list))
    for id_, day, price, _ in rows:
        if id_ is not None and day is not None:
            weeks[id_][day].append(price)
    found = []
    for id_, own in weeks.items():
        runs = []
        for day in sorted(own):
            price = min((round(p, 2) for p in own[day] if p is not None), default=None)
            if runs and runs[-1][2] == price:
                runs[-1][1] = day
            else:
                runs.append([day, day, price])
        found += [(id_, *run, run is runs[-1]) for run in runs]
    return sorted(found, key=str)


def test_weeks_merge_in_any_order_and_again(spark):
    rng = random.Random(4)

    def week(day):  # made-up offers; some ids have several rows, no price or no link
        return [(rng.choice([f"X{i}" for i in range(25)] + [None]), day, rng.choice([None, 100.0, 100.004, 200.0]),
                 rng.choice([None, "a", "b"])) for _ in range(20)]

    state, periods = spark.createDataFrame([], L.STATE_SCHEMA), spark.createDataFrame([], PERIOD_SCHEMA)
    stored = {}
    days = [START + dt.timedelta(7 * w) for w in range(5)]
    for dates in ([days[3]], [days[0], days[1]], [days[4]], [days[2]], [days[4], days[1]], [days[3]]):
        stored |= {d: week(d) for d in dates}
        rows = spark.createDataFrame([r for d in dates for r in stored[d]], ROWS)
        merged = L.merge_weeks(state, rows, dates).checkpoint()
        periods = L.merge_periods(periods, merged).checkpoint()
        state = merged.drop("touched")
    rows = [r for own in stored.values() for r in own]
    assert sorted(map(tuple, L.current_listings(state).collect())) == plain_listings(rows)
    assert sorted(map(tuple, periods.collect()), key=str) == plain_periods(rows)


def test_houses_refreshed_late_and_again_equal_a_full_rebuild(spark, base_dir, tmp_path):
    full = rows_of_spark(refresh.house_weekly_refresh(spark, base_dir, output_root=str(tmp_path / "full")))
    late = str(tmp_path / "late")
    for day in ("2020-09-15", "2020-09-08", None):
        last = rows_of_spark(refresh.house_weekly_refresh(spark, base_dir, day, late))
    state = refresh.latest_state(spark, late)
    assert rows_of_spark(refresh.house_weekly_refresh(spark, base_dir, "2020-09-29", late)) == last
    assert refresh.latest_state(spark, late) == state  # nothing changed, so nothing was merged
    columns = ["id", "snapshot_date", "total_price", "website"]
    crawled = build_house_snapshot(spark, base_dir).select(*columns).collect()
    dates = {r.snapshot_date for r in crawled}
    files = [r for r in house_history(spark, base_dir).select(*columns).collect() if r.snapshot_date not in dates]
    assert dates and sorted(full) == sorted(last) == plain_listings([tuple(r) for r in [*crawled, *files]])
    published = spark.read.parquet(f"{late}/history")
    assert published.count() == len(crawled) + sum(r.snapshot_date is not None for r in files)
    assert spark.read.parquet(f"{late}/shortlist/snapshot_date=2020-09-29").columns[0] == "position"


def test_refresh_after_skipped_weeks_keeps_every_listing(spark, base_dir, tmp_path):
    def ids(root: str) -> set:
        return {r.id for r in spark.read.parquet(f"{root}/current/v=2020-09-29").select("id").collect()}

    late, fresh = str(tmp_path / "late"), str(tmp_path / "fresh")
    refresh.weekly_refresh(spark, base_dir, "2020-09-08", late)
    refresh.weekly_refresh(spark, base_dir, "2020-09-29", late)
    refresh.weekly_refresh(spark, base_dir, "2020-09-29", fresh)
    assert ids(late) == ids(fresh)
    assert sorted(rows_of_spark(spark.read.parquet(f"{late}/current/v=2020-09-29")), key=str) == sorted(
        rows_of_spark(spark.read.parquet(f"{fresh}/current/v=2020-09-29")), key=str)
