"""The weekly refresh: from stored crawl pages to the published shortlist, for apartments and for houses.

A refresh builds the snapshots of the crawls up to its date that were not refreshed yet, and its own again. Each
replaces the weekly file's rows of that date. Weeks whose rows are new or changed, files that arrived since
included, are written to the history and merged into the stored listings and price periods; other weeks are left
alone. So weeks may be skipped, come late or be repeated: the result is that of one full rebuild.

Below ``output_root`` lie

* ``snapshots/<kind>s`` and ``history``, partitioned by snapshot_date;
* ``state/v=...``: the listings with their weeks, the price periods and the list of merged weeks. A refresh
  writes a new version, which counts once its list of weeks is complete, so one that stops halfway is simply
  run again;
* ``current``, ``shortlist`` and, for apartments, ``top_ten``, a folder for each refreshed date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.functions import first_number
from casaflow.operators import listing_state as L
from casaflow.operators.clean import exclude_localities
from casaflow.operators.history import PERIOD_SCHEMA
from casaflow.operators.joins import spread_join
from casaflow.operators.rank import number_rows
from casaflow.plans import crawl
from casaflow.plans.history import apartment_history, house_history
from casaflow.plans.market import SHORTLIST_COLUMNS, criteria, house_shortlist_of, live_links, shortlist_order
from casaflow.session import work_dir
from casaflow.sources import snapshots as S
from casaflow.sources.tables import read_table, write_partitions

WEEKS_SCHEMA = "snapshot_date date, is_crawl boolean, n_rows bigint, checksum decimal(38,0)"
COLUMNS = {"apartment": S.APARTMENT_COLUMNS, "house": S.HOUSE_COLUMNS}


def crawl_dates(spark: SparkSession, base_dir: str, kind: str = "apartment") -> list[dt.date]:
    """Dates of the crawls of one kind, oldest first."""
    runs = read_table(spark, base_dir, "crawl_runs").where(F.col("property_kind") == kind)
    return sorted(r[0] for r in runs.select("run_date").distinct().collect())


def snapshot_as_history(snapshot: DataFrame, kind: str = "apartment") -> DataFrame:
    """Snapshot rows in the history's columns, tagged with the crawl they came from."""
    source = F.concat(F.lit("crawl_"), F.date_format("snapshot_date", "yyyy-MM-dd"))
    return snapshot.withColumn("source_file", source).select(*[c for c, _ in COLUMNS[kind]])


def shortlist_of(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The buyer's apartments among ``rows`` that ``links`` still lead to, not numbered yet."""
    area = F.coalesce(F.col("usable_area"), F.col("built_area"))
    rows = rows.withColumns({
        "usable_area": area,
        "floor_position": (first_number(F.col("height_code")) - F.col("floor")).cast("int"),
        "price_per_sqm": F.try_divide(F.col("total_price"), area),
    }).where(criteria()).select(*[c for c in SHORTLIST_COLUMNS if c != "website"]).distinct()
    links = exclude_localities(links, column="link").distinct()
    joined = spread_join(rows, links, "id", "link_id").withColumn("website", F.col("link"))
    return joined.select(*SHORTLIST_COLUMNS).distinct()


def latest_state(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete version of the stored state, or None before the first refresh."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/state")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    complete = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/state/{n}/weeks/_SUCCESS"))]
    return f"{root}/state/{complete[-1]}" if complete else None


def _summaries(rows: DataFrame, is_crawl: bool) -> list[tuple]:
    """Count and checksum of each week's rows, which tell whether they changed since they were merged."""
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    found = rows.groupBy("snapshot_date").agg(F.count(F.lit(1)), checksum).collect()
    return [(day, is_crawl, n, total) for day, n, total in found]


def refresh_listings(spark: SparkSession, base_dir: str, kind: str, run_date: dt.date | None, root: str) -> str:
    """Bring history, listings and price periods up to ``run_date`` (default: everything stored).

    Returns the folder of the state. Without any changed week this is the one that was there before.
    """
    upto = F.col("snapshot_date") <= F.lit(run_date) if run_date else F.col("snapshot_date").isNotNull()
    before = latest_state(spark, root)
    merged = {r[0]: tuple(r) for r in spark.read.schema(WEEKS_SCHEMA).parquet(f"{before}/weeks").collect()} if before else {}
    crawls = [d for d in crawl_dates(spark, base_dir, kind) if run_date is None or d <= run_date]
    due = [d for d in crawls if d == (run_date or crawls[-1]) or not merged.get(d, (d, False))[1]]
    snapshots = f"{root}/snapshots/{kind}s"
    fresh = crawl.snapshot_from_pages(spark, base_dir, kind).where(F.col("snapshot_date").isin(due))
    write_partitions(fresh, snapshots)
    built = snapshot_as_history(spark.read.schema(fresh.schema).parquet(snapshots).where(F.col("snapshot_date").isin(due)), kind)
    stored = (apartment_history if kind == "apartment" else house_history)(spark, base_dir).where(upto)

    now = {r[0]: r for r in _summaries(stored, False)} | {d: r for d, r in merged.items() if r[1]}
    now |= {r[0]: r for r in _summaries(built, True)}
    changed = sorted(d for d, row in now.items() if merged.get(d) != row)
    if not changed and before:
        return before
    from_crawls = [d for d in changed if now[d][1]]
    rows = built.where(F.col("snapshot_date").isin(from_crawls)).unionByName(
        stored.where(F.col("snapshot_date").isin([d for d in changed if not now[d][1]])))
    write_partitions(rows, f"{root}/history")

    number = int(before.rsplit("v=", 1)[1].split("-")[0]) + 1 if before else 1
    target = f"{root}/state/v={number:06d}-{uuid.uuid4().hex[:12]}"
    state = spark.read.schema(L.STATE_SCHEMA).parquet(f"{before}/listings") if before else spark.createDataFrame([], L.STATE_SCHEMA)
    periods = spark.read.schema(PERIOD_SCHEMA).parquet(f"{before}/periods") if before else spark.createDataFrame([], PERIOD_SCHEMA)
    new = spark.read.schema(rows.schema).parquet(f"{root}/history").where(F.col("snapshot_date").isin(changed))
    L.merge_weeks(state, new, changed).write.parquet(f"{target}/listings")
    both = spark.read.schema(f"{L.STATE_SCHEMA}, touched boolean").parquet(f"{target}/listings")
    L.merge_periods(periods, both).write.parquet(f"{target}/periods")
    spark.createDataFrame(list((merged | now).values()), WEEKS_SCHEMA).coalesce(1).write.parquet(f"{target}/weeks")
    return target


def _refreshed(spark: SparkSession, base_dir: str, kind: str, run_date, output_root: str | None) -> tuple[str, dt.date, DataFrame, DataFrame]:
    """Refresh one kind: its root, the date published, that date's rows and the current listings."""
    asked = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    # Each dataset has a state of its own.
    root = output_root or f"{work_dir(spark)}/refresh-{kind}-{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
    state = refresh_listings(spark, base_dir, kind, asked, root)
    day = asked or max(crawl_dates(spark, base_dir, kind), default=None)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[kind])
    rows = spark.read.schema(schema).parquet(f"{root}/history").where(F.col("snapshot_date") == F.lit(day))
    current = L.current_listings(spark.read.schema(L.STATE_SCHEMA).parquet(f"{state}/listings"))
    path = f"{root}/current/v={day.isoformat()}"
    current.write.mode("overwrite").parquet(path)
    return root, day, rows, spark.read.schema(current.schema).parquet(path)


def house_weekly_refresh(spark: SparkSession, base_dir: str, run_date=None, output_root: str | None = None) -> DataFrame:
    """Refresh the houses up to ``run_date`` (default: all weeks) and publish the shortlist of that date.

    Returns the current listings: one row per house ever offered, with when it was seen, whether it is on offer
    now, its price and the date since which it has had that price in all its weeks.
    """
    root, day, rows, current = _refreshed(spark, base_dir, "house", run_date, output_root)
    short = house_shortlist_of(rows, live_links(spark, base_dir, day, "house"))
    short.write.mode("overwrite").parquet(f"{root}/shortlist/snapshot_date={day.isoformat()}")
    return current


def weekly_refresh(spark: SparkSession, base_dir: str, run_date=None, output_root: str | None = None) -> DataFrame:
    """Refresh the apartments up to ``run_date`` (default: all weeks); publish that date's shortlist and top ten.

    Returns one row per published output: its name, folder and row count.
    """
    root, day, rows, current = _refreshed(spark, base_dir, "apartment", run_date, output_root)
    short = number_rows(shortlist_of(rows, live_links(spark, base_dir, day)), shortlist_order())
    folder = f"snapshot_date={day.isoformat()}"
    short.write.mode("overwrite").parquet(f"{root}/shortlist/{folder}")
    top = short.where(F.col("position") <= 10)
    top.write.mode("overwrite").parquet(f"{root}/top_ten/{folder}")
    outputs = [
        ("snapshot", f"{root}/snapshots/apartments", rows.where(F.col("source_file").startswith("crawl_")).count()),
        ("history", f"{root}/history", rows.count()),
        ("current_listings", f"{root}/current/v={day.isoformat()}", current.count()),
        ("shortlist", f"{root}/shortlist/{folder}", short.count()),
        ("top_ten", f"{root}/top_ten/{folder}", top.count()),
    ]
    return spark.createDataFrame([(n, day, p, c) for n, p, c in outputs],
                                 "output string, snapshot_date date, path string, n_rows bigint")
