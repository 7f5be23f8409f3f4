"""Plan checks: Python runs only in the page parser, and filters reach the stored scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from casaflow.plans import cleaning, history, market
from casaflow.sources import snapshots as S

PYTHON_STAGES = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

HISTORY_JOBS = [
    history.apartment_history, history.latest_weekly_snapshot, history.apply_value_corrections,
    cleaning.clean_typed_listings, cleaning.clean_bounded_listings, cleaning.coordinates_from_other_weeks,
    cleaning.duplicate_listing_groups, market.criteria_filter, market.weekly_market_summary,
    market.listing_lifetimes, market.weekly_listing_churn, market.current_listings_upsert,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", HISTORY_JOBS, ids=[j.__name__ for j in HISTORY_JOBS])
def test_history_jobs_have_no_python_stage(spark, base_dir, job):
    text = plan_text(job(spark, base_dir))
    assert not any(stage in text for stage in PYTHON_STAGES)


def test_latest_snapshot_prunes_partitions(spark, base_dir):
    text = plan_text(history.latest_weekly_snapshot(spark, base_dir))
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "= 2020-09-29" in text


def test_top_n_is_limited_before_the_shuffle(spark, base_dir):
    text = plan_text(market.top_priced_listings(spark, base_dir))
    assert "WindowGroupLimit" in text


def test_typing_is_compiled(spark):
    """The JVM only interprets methods of more than 8,000 bytes."""
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c, _ in S.APARTMENT_COLUMNS if c != "snapshot_date") + ", date_text string")
    raw = raw.union(spark.range(3).select(*[F.col("id").cast("string") for _ in raw.columns]))
    plan = S.apartment_history(raw)._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))]
    assert sizes and max(sizes) <= 8000
