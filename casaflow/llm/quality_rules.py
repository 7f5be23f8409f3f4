"""Judge document quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one measure of a text and votes for good or bad quality, or abstains between its two
thresholds. Expectation-maximisation over the counts of all vote patterns of the corpus estimates, without
labels, how many documents are good and how often each rule casts each vote on good and on bad ones. A
document's posterior probability of being good then weighs its votes by those accuracies, instead of
asking it to pass all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from casaflow.llm.bytes_of_text import gather_runs, hash_spans, text_slices, word_spans

REPEAT_WORDS = 5
#: Below this many words, or above this share of words in repeated windows, no vote is asked.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LETTERS = _CAPITALS | ((np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z"))) | (np.arange(256) >= 128)
_ENDS = np.isin(np.arange(256), list(b".!?:;,"))
#: A rule blames at most this share of good documents. Without a bound, rules that often vote together could
#: pass for the quality itself, and the documents that only one rule catches for good ones.
MOST_BLAMED = 0.02
#: Bytes that don't continue a character.
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class VotingRule:
    """Votes good up to ``good`` and bad from ``bad`` on, or the other way round if ``bad`` is smaller.

    ``value`` is a SQL expression over the measures of a text that passed the base rule.
    """

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        """1 for good, -1 for bad, 0 for no vote."""
        value = F.expr(self.value)
        if self.good < self.bad:
            return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)
        return F.when(value >= self.good, 1).when(value <= self.bad, -1).otherwise(0)


RULES = [
    VotingRule("symbols", "n_symbols / greatest(n_words, 1)", 0.02, 0.2),
    VotingRule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.2, 0.6),
    VotingRule("capitals", "n_capitals / greatest(n_letters, 1)", 0.15, 0.5),
    VotingRule("distinct_words", "n_distinct_words / greatest(sqrt(n_words), 1)", 3.0, 1.5),
    VotingRule("word_length", "abs(word_chars / greatest(n_words, 1) - 6.5)", 3.0, 4.5),
    VotingRule("punctuation", "n_marks / greatest(n_words, 1)", 0.4, 0.8),
]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_letters", "n_distinct_words", "n_marks"]


def _repeated(words: np.ndarray) -> int:
    """Words that lie in a window of REPEAT_WORDS words found twice or more."""
    n = len(words) - REPEAT_WORDS + 1
    if n < 2:
        return 0
    windows = words[:n].copy()
    for k in range(1, REPEAT_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[place] > 1)
    covered[starts] += 1
    covered[starts + REPEAT_WORDS] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    return sum(n - 1 for line, n in Counter(text.split(b"\n")).items() if n > 1 and line.strip(b" \t\n\v\f\r"))


def measure(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the counts in MEASURES added, taken over whole texts; a null text has none.

    Words are runs of anything but ASCII white space, lines are separated by line feeds, and counts of
    characters are of code points. Columns of the same names are replaced. ``keep`` names the input columns
    to keep; without it all stay.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                starts, ends, first = word_spans(data, offsets)
                words = hash_spans(data, starts, ends)
                own = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]

                def per_text(flags: np.ndarray) -> np.ndarray:
                    return np.diff(np.r_[0, np.cumsum(flags)][offsets])

                in_words = np.zeros(len(data), bool)
                in_words[gather_runs(np.arange(len(data)), starts, ends - starts)] = True
                last = np.zeros(len(data), bool)
                last[ends - 1] = _ENDS[data[ends - 1]]
                raw = data.tobytes()
                values = [np.diff(first), per_text(in_words & _CHARACTERS[data]), per_text(_SYMBOLS[data]),
                          [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                          [_repeated(x) for x in own], per_text(data == 10) + 1, per_text(_CAPITALS[data]), per_text(_LETTERS[data]),
                          [len(np.unique(x)) for x in own], per_text(last)]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(name) for name in kept], *[pa.array(v, pa.int64()) for v in values]], names=[*kept, *MEASURES])

    documents = documents.drop(*MEASURES)
    kept = documents.columns if keep is None else keep
    schema = documents.select(*kept).schema
    for name in MEASURES:
        schema = schema.add(name, LongType())
    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(count, schema)


def base_failed() -> Column:
    """Whether a measured text is too short or repeats itself too much for the rules to judge."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class LabelModel:
    """The log odds of good quality before any vote, and what each rule's good, missing or bad vote adds."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability of good quality, given the rules' votes."""
        odds = F.lit(self.prior)
        for vote, (good, none, bad) in zip(votes, self.weights, strict=True):
            odds = odds + F.when(vote > 0, good).when(vote < 0, bad).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns (rows of 1, -1 and 0) and their counts.

    A rule may miss most bad documents and still be right whenever it votes bad, so its votes are estimated
    for good and bad documents apart. The start takes documents without a bad vote as good, which tells the
    two classes apart without a label. A smoothing vote of each sort keeps shares off zero. Ends when no
    estimate moves by ``tolerance``. Without any pattern, no vote changes the even odds.
    """
    if not len(patterns):
        return LabelModel(0.0, ((0.0, 0.0, 0.0),) * patterns.shape[1])
    cast = np.stack([patterns > 0, patterns == 0, patterns < 0], 2).astype(float)
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    while True:
        of_good = ((good * counts) @ cast.reshape(len(cast), -1)).reshape(-1, 3) + 1
        of_bad = (((1 - good) * counts) @ cast.reshape(len(cast), -1)).reshape(-1, 3) + 1
        of_good[:, 2] = np.minimum(of_good[:, 2], MOST_BLAMED * of_good.sum(1))
        weights = np.log(of_good / of_good.sum(1, keepdims=True)) - np.log(of_bad / of_bad.sum(1, keepdims=True))
        prior = log((good @ counts + 1) / ((1 - good) @ counts + 1))
        before, good = good, 1 / (1 + np.exp(-prior - np.einsum("prv,rv->p", cast, weights)))
        if np.abs(good - before).max(initial=0) < tolerance:
            return LabelModel(prior, tuple(map(tuple, weights.tolist())))


def fit(measured: DataFrame, rules: list[VotingRule] = RULES) -> LabelModel:
    """Fit the model on all measured documents that the rules are asked about.

    Only the counts of vote patterns reach the driver: at most three to the power of the number of rules.
    An empty table, or one whose documents all fail the base rule, gives a model without an opinion.
    """
    names = [rule.name for rule in rules]
    rows = (measured.where(~base_failed()).select(*[rule.vote().alias(rule.name) for rule in rules])
            .groupBy(*names).agg(F.count("*").alias("n")).collect())
    patterns = np.array([[row[name] for name in names] for row in rows], float).reshape(-1, len(names))
    return fit_votes(patterns, np.array([row["n"] for row in rows], float))


def judge(measured: DataFrame, model: LabelModel, rules: list[VotingRule] = RULES, least: float = 0.5) -> DataFrame:
    """Add base_failed, quality (the posterior probability of being good) and kept to measured documents."""
    quality = model.probability([rule.vote() for rule in rules])
    return (measured.withColumns({"base_failed": base_failed(), "quality": quality})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
