"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from casaflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(uses: Counter) -> Counter:
    known = {w: n for w, n in uses.items() if w is not None and len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(found, key=lambda v: (-known[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}
    rows = Counter()
    for word, n in known.items():
        root = word
        while root in forms:
            root = forms[root]
        rows[word, forms.get(word), root, n, len(near[word]), known[forms[word]] if word in forms else None] += 1
    return rows


@pytest.fixture(scope="module")
def uses():
    rng = np.random.default_rng(5)
    stems = ["common", "commons", "aaaaaa", "aaaaaaa", "éclairs", "eclairs", "short", "x" * 400, "x" * 401]
    words = Counter({stem: int(rng.integers(5, 3000)) for stem in stems})
    for _ in range(400):  # Many words with a common part, and slips of them.
        word = "international"[:int(rng.integers(4, 13))] + "".join(rng.choice(list("abß"), 3))
        words[word] += int(5 ** rng.uniform(0, 5))
    words |= Counter({"rooted": 5, "rootes": 25, "rootesx": 125, "rootexx": 625, "rotexx": 3125})
    return words


def test_variants_equal_a_comparison_of_all_pairs(spark, uses, monkeypatch):
    counted = spark.createDataFrame(list(uses.items()), "word string, n int")
    words = counted.selectExpr("explode(array_repeat(word, n)) AS word").union(spark.createDataFrame([(None,)] * 9, "word string"))
    want = plain_variants(uses)
    assert Counter(map(tuple, spelling.group_variants(words).collect())) == want
    known = counted.where("n >= 5 AND length(word) >= 6")
    few_pairs = Counter((r.word, r.near) for r in spelling.near_words(known, most_pairs=4).collect())
    assert few_pairs == Counter((w, v) for w in {r[0] for r in want} for v in {r[0] for r in want} if one_edit(w, v))


def test_words_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "Ünïts, ÀB-c x9y"), (None, "Zoë Öl")]
    found = spelling.spelled_words(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(3, "Ünïts"), (3, "Àb"), (3, "c"), (3, "x"), (3, "y"), (None, "zoë"), (None, "Öl")])
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
