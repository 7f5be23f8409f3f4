"""Trade-offs against a comparison of all pairs, on made-up offers with many ties."""

from __future__ import annotations

import random

from casaflow.operators.fronts import trade_offs
from casaflow.plans import trade_offs as plan

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

SCHEMA = "week int, price double, area double, year int, top boolean"


def beats(a, b) -> bool:
    return a != b and a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3] and a[4] >= b[4]


def test_trade_offs_equal_all_pairs(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(3), float(rng.randrange(1, 25)), float(rng.randrange(1, 25)), rng.randrange(2000, 2005), rng.random() < 0.3)
            for _ in range(900)]
    want = {r for r in rows if not any(beats(q, r) for q in rows)}
    odd = [(0, None, 99.0, 2010, True), (1, 1.0, 99.0, None, True), (None, 1.0, 99.0, 2010, True)]
    found = trade_offs(spark.createDataFrame(rows + odd, SCHEMA), "week", "price", "area", ["year", "top"]).collect()
    assert len(found) == len(want) > 10 and set(map(tuple, found)) == want
    assert trade_offs(spark.createDataFrame([], SCHEMA), "week", "price", "area", ["year", "top"]).count() == 0


def test_best_trade_offs_equal_their_statement(spark, base_dir, duck):
    assert_same_rows(rows_of_spark(plan.best_trade_offs(spark, base_dir)), rows_of_duck(duck, plan.BEST_TRADE_OFFS_SQL))
