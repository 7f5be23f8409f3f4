"""The prefix trie against a plain one in memory. All turns are made up."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from casaflow.llm.conversation_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple]]) -> Counter:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = Counter()
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves = sum(totals[c][0] for c in children[node]) or 1
        saved = sum(totals[c][1] for c in children[node]) + (len(own) - 1) * len(node[-1][1].split() if node else [])
        totals[node] = leaves, saved
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows[min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves, saved,
             hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("shard_members", [None, 1, 10_000])
def test_trie_equals_a_plain_one(spark, shard_members):
    rng = np.random.default_rng(3)
    conversations = {i: [(("user", "bot")[t % 2], "word " * int(rng.integers(1, 4))) for t in range(int(rng.integers(0, 7)))]
                     for i in range(300)}
    conversations |= {1000 + i: [("user", "hello there")] * 3 for i in range(200)} | {5000: [("bot", "x")] * 400}
    rows = [(c, t, role, text, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_members)
    assert Counter(map(tuple, found.collect())) == plain_trie(conversations)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 2, "user", "a b", None), (2, 0, "", "", None), (2, 5, "user", "a b", None),
            (2, 5, "user", "a b", None), (None, 1, "user", "lost", None)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = plain_trie({1: [("", ""), ("user", "a b")], 2: [("", ""), ("user", "a b"), ("user", "a b")]})
    assert Counter(map(tuple, found)) == want
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_gives_back_everything_in_order():
    queue, rng = SpillingQueue(room=10), np.random.default_rng(1)
    items = [(int(a), i) for i, a in enumerate(rng.integers(0, 50, 500))]
    taken = []
    for i, item in enumerate(items):
        queue.push(item)
        if i == 300:
            taken = list(queue.pop_below((20,)))
            assert taken == sorted(x for x in items[:301] if x < (20,))
    assert sorted(taken + list(queue.pop_below((100,)))) == sorted(items)
