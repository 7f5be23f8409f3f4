"""Relists and the survival curve against plain recomputations over small made-up listings."""

import datetime as dt
import random

from casaflow.plans import lifecycle

START = dt.date(2020, 7, 7)
RELIST_SCHEMA = "id string, snapshot_date date, latitude double, longitude double, rooms int, usable_area double, floor int"


def expected_relists(rows: list[tuple]) -> set[tuple]:
    spans, prints = {}, {}
    for id_, day, *flat in rows:
        if id_ is None or day is None:
            continue
        first, last = spans.get(id_, (day, day))
        spans[id_] = min(first, day), max(last, day)
        if None not in flat:
            prints.setdefault(id_, set()).add(tuple(flat))
    found = set()
    for id_, own in prints.items():
        before = [x for x in prints if x != id_ and prints[x] & own and spans[x][0] < spans[id_][0]]
        if before and all(spans[x][1] < spans[id_][0] for x in before):
            last = max(spans[x][1] for x in before)
            found.add((id_, spans[id_][0], min(x for x in before if spans[x][1] == last), last, (spans[id_][0] - last).days // 7))
    return found


def test_relists_equal_recomputation(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        first = rng.randrange(12)
        for week in range(first, min(12, first + rng.randrange(1, 4))):
            flat = [46.0 + rng.randrange(12), 23.0, 2, 50.0, rng.choice([1, 1, 1, None])]
            rows += [(f"X{i}", START + dt.timedelta(7 * week), *flat)] * rng.choice([1, 1, 2])
    rows += [(None, START, 46.0, 23.0, 2, 50.0, 1), ("X0", None, 46.0, 23.0, 2, 50.0, 1)]
    want = expected_relists(rows)
    assert len(want) > 5
    assert {tuple(r) for r in lifecycle.relists(spark.createDataFrame(rows, RELIST_SCHEMA)).collect()} == want
    assert lifecycle.relists(spark.createDataFrame([], RELIST_SCHEMA)).count() == 0


def test_relists_read_the_archive(spark, base_dir):
    found = lifecycle.listing_relists(spark, base_dir).collect()
    assert found and len({r.id for r in found}) == len(found)
    assert all(r.previous_last_seen < r.first_seen and r.previous_id != r.id for r in found)
    assert min(r.previous_last_seen for r in found) < dt.date(2020, 7, 1)


def test_survival_of_hand_counted_listings(spark):
    weeks = {"old": [1, 2], "a": [2], "b": [2, 4], "c": [2, 3], "d": [3, 4], "e": [4]}
    rows = [("house", id_, START + dt.timedelta(7 * w)) for id_, seen in weeks.items() for w in seen] * 2
    rows += [("house", None, START), ("house", "f", None)]
    found = lifecycle.survival(spark.createDataFrame(rows, "property_kind string, id string, snapshot_date date")).orderBy("weeks")
    assert [(r.weeks, r.n_at_risk, r.n_left, r.n_online, round(r.share_remaining, 9)) for r in found.collect()] == [
        (1, 5, 1, 1, 0.8), (2, 3, 1, 1, round(0.8 * 2 / 3, 9)), (3, 1, 0, 1, round(0.8 * 2 / 3, 9))]
