"""Edge cases of the Column expressions and cleaning steps, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casaflow import functions as FN
from casaflow.functions import text as TX
from casaflow.operators import clean as C
from casaflow.operators import stats as ST
from casaflow.operators.rank import top_n_with_ties
from casaflow.plans.crawl import floor_parts
from casaflow.plans.market import locality


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_first_number_and_digit(spark):
    assert col_values(spark, ["S+P+21E", "2S+P+10E", "54,5 mp", "P", None], FN.first_number) == [21, 2, 54, None, None]
    assert col_values(spark, ["Etaj 10 / 12", "Parter / 4"], FN.first_digit) == [1, 4]


def test_floor_parts(spark):
    df = spark.createDataFrame([("Etaj 10 / 12",), ("Parter / 4",), ("3",), ("Demisol",)], "v string")
    p = floor_parts(F.col("v"))
    got = df.select(p["floor"], p["total_floors"]).collect()
    assert [tuple(r) for r in got] == [(10, 12), (None, 4), (3, None), (None, None)]


def test_all_numbers(spark):
    assert col_values(spark, ["2S+P+10E", "P"], FN.all_numbers) == [[2, 10], []]


def test_id_from_url(spark):
    urls = ["https://x.example/a/flat-X00GJDGXS", "https://x.example/a/flat-lowercase", "https://x.example/X1AB?ref=X2CD"]
    assert col_values(spark, urls, FN.id_from_url) == ["X00GJDGXS", None, None]
    assert col_values(spark, urls, FN.id_match_count) == [1, 0, 2]


def test_parse_mixed_date(spark):
    texts = ["2020-09-29", "29/09/2020", "31/02/2020", " 2020.9.1 ", "07_07_2020", "NA", None]
    assert col_values(spark, texts, FN.parse_mixed_date) == [
        dt.date(2020, 9, 29), dt.date(2020, 9, 29), None, dt.date(2020, 9, 1), dt.date(2020, 7, 7), None, None]


def test_latest_tuesday():
    assert FN.latest_weekday_on_or_before("2020-09-28") == dt.date(2020, 9, 22)
    assert FN.latest_weekday_on_or_before("2020-09-29") == dt.date(2020, 9, 29)
    assert FN.latest_weekday_on_or_before("2020-09-30") == dt.date(2020, 9, 29)


def test_lenient_numbers(spark):
    texts = ["1e+05", " 64 ", "64,5", "la cerere", "NaN", "Infinity", "1d", "2.0", "2.5", "3000000000", ""]
    assert col_values(spark, texts, FN.read_double) == [1e5, 64.0, None, None, None, None, None, 2.0, 2.5, 3e9, None]
    assert col_values(spark, texts, FN.read_int) == [100000, 64, None, None, None, None, None, 2, None, None, None]


def test_missing_markers(spark):
    assert col_values(spark, [" NA ", "", "\t", "\tdecomandat ", None], FN.missing_to_null) == [
        None, None, None, "\tdecomandat ", None]


def test_vat_flag_and_total(spark):
    df = spark.createDataFrame([(["+ TVA"],), (["TVA inclus", "fara"],), ([],), (None,)], "n array<string>")
    assert [r[0] for r in df.select(FN.vat_flag(F.col("n"))).collect()] == ["TVA", "TVA", "Fara TVA", "Fara TVA"]
    df = spark.createDataFrame([(100.0, "TVA"), (100.0, "Fara TVA"), (None, "TVA"), (100.0, None)], "p double, v string")
    assert [r[0] for r in df.select(FN.total_with_vat(F.col("p"), F.col("v"))).collect()] == [119.0, 100.0, None, None]


def test_scaled_usd_price(spark):
    texts = ["USD125.000", "USD1.250.000", "USD9.500", "125.000 EUR", None]
    assert col_values(spark, texts, FN.scaled_usd_price) == [125000.0, 1250000.0, 9500000.0, None, None]


def test_price_per_area_zero_area(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, None), (100.0, 4.0)], "p double, a double")
    assert [r[0] for r in df.select(F.try_divide("p", "a")).collect()] == [None, None, 25.0]


def test_bounds_keep_null(spark):
    df = spark.createDataFrame([(6, 2021), (7, None), (64, None), (None, 2022), (None, 2100), (None, None)],
                               "bathrooms int, construction_year int")
    df = df.withColumns({"kitchens": F.lit(None).cast("int"), "rooms": F.lit(None).cast("int")})
    kept = C.filter_bounds_keep_null(df).select("bathrooms", "construction_year").collect()
    assert [tuple(r) for r in kept] == [(6, 2021), (None, None)]


def test_exclude_localities_drops_null_and_is_case_sensitive(spark):
    df = spark.createDataFrame([("https://x/floresti/a",), ("https://x/Floresti/a",), (None,)], "website string")
    assert [r[0] for r in C.exclude_localities(df).collect()] == ["https://x/Floresti/a"]


def test_zscore_skips_constant_column(spark):
    rows = [(1.0, 5.0)] * 20 + [(100.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, k double")
    kept = ST.zscore_filter(df, ["x", "k"]).collect()
    assert len(kept) == 20 and all(r.x == 1.0 for r in kept)


def test_numeric_summary_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    r = ST.numeric_summary(df, ["x"]).first()
    assert (r["min"], r["q1"], r["median"], r["mean"], r["q3"], r["max"], r["n_missing"]) == (
        1.0, 1.75, 2.5, 4.0, 4.75, 10.0, 1)


def test_median_fill(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert sorted(r[0] for r in C.fill_medians(df, ["x"]).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_paired_fill_and_levels(spark):
    df = spark.createDataFrame([(None, "lux"), ("nedecomandat", None), (None, None), ("vagon", "4"), (" circular ", "")],
                               "compartments string, comfort string")
    out = [tuple(r) for r in C.normalize_layout_comfort(df).select(
        "compartments", "comfort", "compartments_rank", "comfort_rank").collect()]
    assert out == [("decomandat", "lux", 1, 1), ("nedecomandat", "3", 3, 4), (None, None, None, None),
                   ("nedecomandat", None, 3, None), ("semidecomandat", "2", 2, 3)]
    # A second pass changes nothing for values inside the level lists. An
    # out-of-list comfort such as '4' is nulled only at the end, so a second
    # pass then fills it from the layout.
    in_domain = df.where(F.coalesce(F.col("comfort"), F.lit("")) != "4")
    once = C.normalize_layout_comfort(in_domain)
    twice = C.normalize_layout_comfort(once.drop("compartments_rank", "comfort_rank"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_label_houses(spark):
    df = spark.createDataFrame([("Casa Central", None, None), ("Apartament semicentral", None, None),
                                ("Central", "bloc de apartamente", None), ("Gruia", None, 1990)],
                               "title string, type string, construction_year int")
    assert [r.type for r in C.label_houses_by_keywords(df).collect()] == ["casa/vila", None, "bloc de apartamente",
                                                                          None]


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(5,), (4,), (4,), (3,)], "x int")
    assert sorted((r.x for r in top_n_with_ties(df, F.col("x").desc(), 2).collect()), reverse=True) == [5, 4, 4]


def test_sparse_rows(spark):
    cols = [f"c{i}" for i in range(10)]
    three = [None] * 3 + [1] * 7
    four = [None] * 4 + [1] * 6
    df = spark.createDataFrame([tuple(three), tuple(four)], ", ".join(f"{c} int" for c in cols))
    assert [r.n_missing for r in C.drop_sparse_rows(df, 0.3, cols).collect()] == [3]


def test_locality_from_url(spark):
    urls = ["https://x.example/vanzare/cluj-napoca/manastur/2-camere-X1", "https://x.example/cluj-napoca/nolocal",
            None]
    assert col_values(spark, urls, locality) == ["manastur", None, None]


def test_profile_writes_doubles_in_shortest_form(spark):
    df = spark.createDataFrame([(1e7,), (12.5,), (20.0,)], "x double")
    assert ST.table_profile(df).first().samples == ["12.5", "20.0", "10000000.0"]


def test_split_part_or_null(spark):
    df = spark.createDataFrame([("a:b:c",), ("a",), (None,)], "x string")
    got = [tuple(r) for r in df.select(TX.split_part_or_null(F.col("x"), ":", 0),
                                       TX.split_part_or_null(F.col("x"), ":", 1)).collect()]
    assert got == [("a", "b"), ("a", None), (None, None)]
