"""Mixing sources: exact targets, copies near them, odd rows. All rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from casaflow.llm import mixing

SCHEMA = "doc_id bigint, source string, size bigint, target string"


def plain_targets(sizes: dict, weights: dict) -> dict:
    """Share the whole by weight, fix what is over three times its size, and share the excess again."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    made = [(i, f"s{min(int(rng.exponential(3)), 11)}", int(rng.lognormal(4, 1.2)), "clash") for i in range(4000)]
    return made + [(None, None, 40, None), (1, None, None, None), (2, "empty", 0, None), (3, "s1", 0, "x"), (3, "s1", 0, "x")]


def weights_of(spark, sources):
    return {s: i % 3 + 1 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def test_mix_meets_its_targets(spark, rows):
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    weights = weights_of(spark, sizes)
    weighing = spark.createDataFrame(list(weights.items()), "source string, weight int")
    planned = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA), weighing)
    found = planned.collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in found) == Counter((d, s, n or 0) for d, s, n, _ in rows)
    want, taken, longest = plain_targets(dict(sizes), weights), Counter(), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        expected = r.target / r.source_size if r.source_size else 0
        assert int(expected) <= r.copies <= min(3, int(expected) + 1)
        taken[r.source] += r.copies * r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(longest[source] / 2, 0.01 * target)
    again = mixing.plan_mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), weighing)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    mixed = mixing.take_copies(planned)
    assert mixed.count() == sum(r.copies for r in found) and mixed.columns == ["doc_id", "source", "size"]


def test_mix_of_nothing_and_of_unweighted_sources(spark):
    weighing = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.plan_mix(spark.createDataFrame([], SCHEMA), weighing).count() == 0
    found = mixing.plan_mix(spark.createDataFrame([(1, "a", 5, None), (2, "b", 5, None)], SCHEMA), weighing).collect()
    assert {(r.source, r.target, r.copies) for r in found} == {("a", 5.0, 1), ("b", None, 0)}


def test_words_are_counted_between_ascii_white_space(spark):
    texts = [None, "", " \n", "a b", "\x1ca b \x0bc", "日本 語"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.count_words("text").alias("n"))
    assert dict(map(tuple, frame.collect())) == dict(zip(texts, [0, 0, 0, 2, 2, 2]))
