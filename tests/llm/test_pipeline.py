"""The stages of the pipeline on odd rows, whose other columns have the names that the operators use.

All texts are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from casaflow.llm.line_dedup import repeated_lines
from casaflow.llm.quality_rules import fit_votes

SCHEMA = "doc_id bigint, text string, n_words string, quality double, kept string, n_removed_lines string, n_chars int"
OWN = ("mine", 0.25, "yes", "none")


def prose(seed: int, n: int = 120) -> str:
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioulnrst"), int(rng.integers(2, 9)))) for _ in range(n)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(words)).capitalize()


def frame(spark, texts):
    return spark.createDataFrame([(i, t, *OWN, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("texts", [[], [None, "", "too short", " \n "]])
def test_stages_take_tables_without_good_documents(spark, texts):
    for name, stage in pipeline.STAGES:
        found = stage(spark, frame(spark, texts), "")
        assert found.count() == 0 or name != "quality rules"
    assert fit_votes(np.zeros((0, 2)), np.zeros(0)).weights == ((0.0, 0.0, 0.0),) * 2


def test_stages_keep_other_columns_and_do_their_work(spark):
    shared = "First shared line here.\nSecond shared line here.\nThird shared line here."
    texts = [prose(1), prose(2), None, "bad", prose(3) + "\n" + shared, shared + "\n" + prose(4), prose(1),
             prose(5) + " Write to jane.roe@example.com today."]
    docs = frame(spark, texts)
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        rows = found.collect()
        assert {tuple(r)[2:6] for r in rows} == {OWN}
        kept[name] = {r.doc_id: r.text for r in rows}
        assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    assert set(kept["quality rules"]) == {0, 1, 4, 5, 6, 7}
    assert kept["line dedup"][5] == prose(4) and kept["line dedup"][4] == texts[4]
    assert set(kept["near duplicates"]) == {0, 1, 2, 3, 4, 5, 7}
    assert "jane.roe@example.com" not in kept["personal data"][7] and kept["personal data"][1] == texts[1]
    packed = pipeline.pack_sequences(spark, docs, "")
    assert set(r.doc_id for r in packed.collect()) == set(range(len(texts)))


def test_repeated_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    texts = ["\n".join(rng.choice(["a", "b", "c", "d", "", " "], int(rng.integers(0, 12)))) for _ in range(80)]
    first, want = {}, {}
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip()]
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if first.setdefault(window, (i, at)) != (i, at):
                want.setdefault(i, set()).update(range(at, at + 3))
    found = repeated_lines(pipeline.line_dedup.with_key(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    got = Counter((r["_doc"], frozenset(r["_repeated"])) for r in found.collect())
    plain = Counter((i, frozenset(lines)) for i, lines in want.items())
    # Equal texts share their hash but not their number, so each document is compared on its own.
    assert got == plain
