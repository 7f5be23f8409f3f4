"""Snapshot CSV files: three header generations read by name, and write-then-read round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casaflow.sources import snapshots as S
from casaflow.sources.csv_snapshots import (
    normalize_names, read_snapshot_csvs, rename_positional, snake_case, write_snapshot_csv,
)
from casaflow.sources.tables import read_table

# File headers of the three generations, as the crawler wrote them.
NEW_HEADER = ["ID", "Title", "Date", "Compartments", "Comfort", "Floor", "Bathrooms", "Kitchens", "Rooms",
              "Built Area", "Usable Area", "Total Usable Area", "Construction Year", "Balconies", "Garages",
              "Parking Spots", "Height Regiment", "Resistence Structure", "Type", "Price", "VAT", "Website",
              "Total Price", "Latitude", "Longitude"]
MIDDLE_HEADER = [h for h in NEW_HEADER if h != "Website"]
OLD_HEADER = [{"Construction Year": "An construcţie", "Parking Spots": "Parking Places"}.get(h, h)
              for h in MIDDLE_HEADER]


def test_snake_case_names():
    assert [snake_case(h) for h in ("Total Usable Area", "An construcţie", "Date", "Height Regiment",
                                    "Resistence Structure", "Parking.Places")] == [
        "total_usable_area", "an_constructie", "date_text", "height_code", "structure", "parking_places"]


def test_rename_positional_checks_width(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    try:
        rename_positional(df, ["x"])
        raise AssertionError("width mismatch accepted")
    except ValueError:
        pass
    assert normalize_names(spark.createDataFrame([(1,)], "`Usable.Area` int")).columns == ["usable_area"]


def test_csv_files_load_to_the_same_history(spark, base_dir, tmp_path):
    raw = read_table(spark, base_dir, "apartment_snapshot_rows")
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    folder = tmp_path / "snapshots"
    folder.mkdir()
    for name in files:
        pdf = raw.where(F.col("source_file") == name).toPandas()
        if "_2020_07" in name:
            header = OLD_HEADER
        elif pdf["website"].notna().any():
            header = NEW_HEADER
        else:
            header = MIDDLE_HEADER
        cols = [snake_case(h) for h in header]
        pdf[cols].to_csv(folder / name, header=header, index=False)
    from_csv = S.apartment_history(read_snapshot_csvs(spark, str(folder)))
    from_table = S.apartment_history(raw)
    assert sorted(map(str, from_csv.collect())) == sorted(map(str, from_table.collect()))


def test_snapshot_csv_write_then_read(spark, base_dir, tmp_path):
    h = S.apartment_history(read_table(spark, base_dir, "apartment_snapshot_rows"))
    out = str(tmp_path / "written")
    write_snapshot_csv(h, out)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"') \
        .option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).schema(
            ", ".join(f"{c} {t}" for c, t in S.APARTMENT_COLUMNS if c != "snapshot_date") + ", snapshot_date date") \
        .csv(out).select(*[c for c, _ in S.APARTMENT_COLUMNS])
    assert sorted(map(str, back.collect())) == sorted(map(str, h.collect()))
    assert all(d.startswith("snapshot_date=") for d in os.listdir(out) if not d.startswith(("_", ".")))
