"""Properties that hold for any input, checked on generated rows and on the odd tables."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casaflow.operators import clean as C
from casaflow.plans import cleaning, history
from tests.conftest import data_root

texts = st.one_of(st.none(), st.sampled_from(["", " ", "NA", "\tdecomandat ", "decomandat", "vagon", "circular",
                                              "semidecomandat", "nedecomandat", "lux", "1", "2", "3", "4", " 1"]))
numbers = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
PROPS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPS
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=30))
def test_trim_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = C.trim_text_columns(df)
    assert once.collect() == C.trim_text_columns(once).collect()


@PROPS
@given(st.lists(st.tuples(numbers, numbers), min_size=1, max_size=30))
def test_fills_never_change_present_values(spark, rows):
    df = spark.createDataFrame(rows, "bathrooms int, balconies int")
    filled = C.fill_constants(df, {"bathrooms": 1, "balconies": 0}).collect()
    for (b, k), r in zip(rows, filled):
        assert r.bathrooms == (1 if b is None else b) and r.balconies == (0 if k is None else k)


@PROPS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(1, 1e6)), st.one_of(st.none(), st.floats(40, 50))),
                min_size=1, max_size=30))
def test_holdout_halves_partition_the_rows(spark, rows):
    df = C.holdout_flag(spark.createDataFrame(rows, "price double, latitude double"))
    n = df.count()
    assert df.where("holdout").count() + df.where("NOT holdout").count() == n


def test_results_do_not_depend_on_partitioning(spark, base_dir):
    h = history.apartment_history(spark, base_dir)
    a = sorted(map(tuple, C.normalize_layout_comfort(h.repartition(1)).select("id", "compartments", "comfort")
                   .collect()), key=str)
    b = sorted(map(tuple, C.normalize_layout_comfort(h.repartition(7, "id")).select("id", "compartments", "comfort")
                   .collect()), key=str)
    assert a == b


def test_history_write_read_round_trip(spark, base_dir, tmp_path):
    h = history.apartment_history(spark, base_dir)
    history.write_history(h, str(tmp_path / "h"))
    back = spark.read.parquet(str(tmp_path / "h")).select(*h.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)


ODD = os.path.join(data_root(), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
def test_all_history_jobs_run_on_odd_tables(spark):
    jobs = [history.apartment_history, history.snapshot_file_inventory, history.quarantine_snapshot_rows,
            history.apply_value_corrections, cleaning.clean_statistical_listings, cleaning.outlier_audit,
            cleaning.table_profile, cleaning.duplicate_listing_clusters, cleaning.iterative_outlier_removal]
    for job in jobs:
        job(spark, ODD).write.format("noop").mode("overwrite").save()
    h = history.apartment_history(spark, ODD)
    raw = spark.read.parquet(f"{ODD}/apartment_snapshot_rows.parquet")
    assert h.count() == raw.where(F.col("source_file").startswith("apartments_")).count()
