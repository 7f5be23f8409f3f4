"""The asking-price index against a plain recomputation over the collected histories."""

from math import prod

import pytest

from casaflow.plans import market
from casaflow.plans.history import union_property_histories


def test_price_index_equals_recomputation(spark, base_dir):
    prices: dict = {}
    for r in union_property_histories(spark, base_dir).collect():
        if r.id is not None and r.snapshot_date is not None and (r.total_price or 0) > 0:
            week = prices.setdefault(r.property_kind, {}).setdefault(r.snapshot_date, {})
            week[r.id] = min(r.total_price, week.get(r.id, r.total_price))
    expected = {}
    for kind, weeks in prices.items():
        before, index = {}, 100.0
        for date in sorted(weeks):
            ratios = [p / before[i] for i, p in weeks[date].items() if i in before]
            change = prod(r ** (1 / len(ratios)) for r in ratios) if ratios else None
            index *= change or 1
            expected[kind, date] = (len(ratios), change, index)
            before = weeks[date]
    found = {(r[0], r[1]): tuple(r)[2:] for r in market.asking_price_index(spark, base_dir).collect()}
    assert expected and found.keys() == expected.keys()
    for key, (n, change, index) in expected.items():
        assert found[key] == (n, change and pytest.approx(change), pytest.approx(index))
