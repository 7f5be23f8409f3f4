"""The tables that the cleaning jobs write, read back."""

from collections import Counter

import pytest

from casaflow.plans import cleaning
from casaflow.plans.history import apartment_history


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("job, tables", [
    (cleaning.clean_typed_listings, {"cleaned", "profile"}),
    (cleaning.clean_bounded_listings, {"cleaned", "summary_before", "summary_after", "audit"}),
    (cleaning.clean_statistical_listings, {"cleaned", "holdout", "category_counts", "missing_comfort"}),
])
def test_cleaning_writes_its_tables(spark, base_dir, tmp_path, job, tables):
    result = job(spark, base_dir, str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").iterdir()} == tables
    stored = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in tables}
    assert rows(stored["cleaned"].select(*result.columns)) == rows(result)
    assert all(table.count() > 0 for table in stored.values())
    if "profile" in stored:
        assert {r.n_rows for r in stored["profile"].collect()} == {result.count()}


def test_holdout_halves_partition_the_history(spark, base_dir, tmp_path):
    out = str(tmp_path / "halves")
    flags = cleaning.holdout_split(spark, base_dir, out).groupBy("holdout").count().collect()
    assert {r.holdout: r["count"] for r in flags} == {
        True: spark.read.parquet(f"{out}/holdout").count(), False: spark.read.parquet(f"{out}/modelling").count()}


def test_dense_columns_are_written(spark, base_dir, tmp_path):
    out = str(tmp_path / "dense")
    report = cleaning.drop_sparse_columns(spark, base_dir, output_path=out).collect()
    assert set(spark.read.parquet(f"{out}/listings").columns) == {r.column_name for r in report if r.kept}
    empty = cleaning.drop_sparse_columns(spark, base_dir, -1.0, str(tmp_path / "none")).collect()
    assert len(empty) == len(apartment_history(spark, base_dir).columns) and not any(r.kept for r in empty)
