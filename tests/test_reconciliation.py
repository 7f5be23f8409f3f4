"""Agreement of page-built snapshots with files, on hand-written rows."""

import datetime as dt

from casaflow.plans import reconciliation

DAY = dt.date(2020, 9, 29)
SCHEMA = "id string, snapshot_date date, title string, price double, total_price double"


def test_columns_are_compared_per_date(spark):
    pages = [("A", DAY, " flat\t", 10.001, None), ("B", DAY, "", 5.0, 6.0), (" ", DAY, "no id", 1.0, 1.0)]
    files = [("A ", DAY, "flat", 10.0, 3.0), ("A", DAY, "flat", 12.0, None), ("C", DAY, "gone", None, None),
             ("B", DAY - dt.timedelta(7), "other week", 5.0, 6.0)]
    found = reconciliation.reconcile(spark.createDataFrame(pages, SCHEMA), spark.createDataFrame(files, SCHEMA))
    assert {r.column_name: tuple(r)[2:] for r in found.collect()} == {
        "id": (1, 0, 1, 1), "title": (1, 0, 0, 1), "price": (1, 0, 1, 0), "total_price": (0, 0, 1, 1)}


def test_stored_pages_pair_with_files_by_id(spark, base_dir):
    found = reconciliation.snapshot_reconciliation(spark, base_dir).collect()
    assert {r.property_kind for r in found} == {"apartment", "house"}
    ids = [r for r in found if r.column_name == "id"]
    assert sum(r.n_equal for r in ids) > 0 and all(r.n_differ == 0 for r in ids)
