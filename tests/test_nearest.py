"""Nearest neighbours against a comparison of all pairs, on made-up places."""

from __future__ import annotations

import math

import numpy as np

from casaflow.operators.nearest import nearest_points
from casaflow.plans import comparables

from .conftest import assert_same_rows, rows_of_duck, rows_of_spark

SCHEMA = "id string, latitude double, longitude double, rooms int"


def metres(a, b) -> int:
    la, lb = math.radians(a[1]), math.radians(b[1])
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(min(half, 1.0))))


def all_pairs(rows, k):
    return {a[0]: sorted((metres(a, b), b[0]) for b in rows if b[0] != a[0] and b[3] == a[3])[:k] for a in rows}


def found(spark, rows, k):
    near = nearest_points(spark.createDataFrame(rows, SCHEMA), "rooms", k)
    return {r.id: [(o.metres, o.id) for o in r.nearest] for r in near.collect()}


def test_neighbours_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    places = [(46.77 + rng.normal(0, 0.02), 23.6 + rng.normal(0, 0.03)) for _ in range(250)]
    places += [(46.77, 23.6)] * 60  # one crowded address
    places += [(46.8 + rng.uniform(0, 2e-4), 23.7 + rng.uniform(0, 2e-4)) for _ in range(150)]  # a crowded block
    places += [(rng.uniform(-1, 1), 180 - abs(rng.normal(0, 0.5))) for _ in range(20)]
    places += [(rng.uniform(-1, 1), -180 + abs(rng.normal(0, 0.5))) for _ in range(20)]
    places += [(90.0, 0.0), (90.0, 100.0), (89.9, -170.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0)]
    rows = [(f"X{i:04d}", float(lat), float(lon), int(i % 7 == 0) + 1) for i, (lat, lon) in enumerate(places)]
    rows += [("alone", 46.7, 23.6, 9), ("pair1", 46.7, 23.6, 8), ("pair2", -46.7, -23.6, 8)]
    for k in (1, 10):
        assert found(spark, rows + [(None, 1.0, 1.0, 1), ("nowhere", None, 1.0, 1)], k) == all_pairs(rows, k)


def test_no_places(spark):
    assert found(spark, [], 3) == {}


def test_comparables_equal_their_statement(spark, base_dir, duck):
    found = comparables.nearest_comparables(spark, base_dir)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck, comparables.NEAREST_COMPARABLES_SQL))
