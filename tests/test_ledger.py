"""Tables kept in step with files that are added, replaced and removed. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from casaflow.plans import sync
from casaflow.sources import snapshots as S
from casaflow.sources import store
from casaflow.sources.ledger import SourceFile

COLUMNS = [c for c, _ in S.HOUSE_COLUMNS if c not in ("snapshot_date", "source_file")]
RAW = ", ".join(f"{c} string" for c in [*COLUMNS, "date_text", "source_file"])
TABLE = "house_snapshot_rows"


def house(id_, name, price="100"):
    row = dict.fromkeys(COLUMNS) | {"id": id_, "total_price": price}
    return (*row.values(), "2020-07-07", name)


def values(frame):
    return Counter((r.id, r.total_price, r.source_file) for r in frame.collect())


def write(spark, path, rows):
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(path)


def test_deliveries_replace_files_and_survive_a_stop(spark, tmp_path):
    a, b, stray = "houses_2020-07-07.csv", "houses_2020-07-14.csv", "apartments_2020-07-07.csv"
    first = [SourceFile(n, f"{tmp_path}/in/1/{i}", "1") for i, n in enumerate((a, b, stray))]
    second = [SourceFile(a, f"{tmp_path}/in/2/0", "2")]
    for file in first:
        write(spark, file.path, [house("X1", file.name), house("X1", file.name), house("X2", file.name)])
    write(spark, second[0].path, [house("X3", a, "5")])
    root, day = str(tmp_path / "out"), dt.date(2020, 7, 8)
    ledger = sync.open_history(spark, root, TABLE)
    assert values(sync.synced_history(ledger, TABLE)) == Counter()
    assert sync.take_delivery(ledger, TABLE, first, day, spark.read.parquet) == 3

    def stopped(*paths):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        sync.take_delivery(ledger, TABLE, second, day, stopped)
    for _ in range(2):  # after the stop, and once more
        ledger = sync.open_history(spark, root, TABLE)
        sync.take_delivery(ledger, TABLE, [*first, *second], day, spark.read.parquet)
        assert values(sync.synced_history(ledger, TABLE)) == Counter({("X3", 5.0, a): 1, ("X1", 100.0, b): 2, ("X2", 100.0, b): 1})
    versions = sync.delivered_versions(spark, {TABLE: ledger}).collect()
    assert sorted((r.source_file, r.version, r.n_rows, r.is_current) for r in versions) == [
        (stray, 1, 3, True), (a, 1, 3, False), (a, 2, 1, True), (b, 1, 3, True)]


def test_store_parses_only_files_that_changed(spark, tmp_path):
    raw, name, parsed = str(tmp_path / "raw"), "houses_2020-07-07.csv", []

    def build(rows):
        parsed.append(rows)
        return S.house_history(rows)

    def found():
        return values(store.stored(spark, raw, "test_houses", build))

    spark.createDataFrame([house("X1", name), house("X2", name)], RAW).coalesce(1).write.parquet(raw)
    assert found() == Counter({("X1", 100.0, name): 1, ("X2", 100.0, name): 1})
    n = len(parsed)
    assert found() == Counter({("X1", 100.0, name): 1, ("X2", 100.0, name): 1}) and len(parsed) == n
    spark.createDataFrame([house("X3", name, "7")], RAW).coalesce(1).write.mode("append").parquet(raw)
    assert found() == Counter({("X1", 100.0, name): 1, ("X2", 100.0, name): 1, ("X3", 7.0, name): 1})
    assert len(parsed[-1].inputFiles()) == 1 and parsed[-1].count() == 1  # only the new file was read
    write(spark, raw, [house("X4", name)])
    assert found() == Counter({("X4", 100.0, name): 1})
