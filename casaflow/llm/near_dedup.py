"""Groups of near-duplicate documents, by MinHash bands, odd sketches and a check on full shingle sets.

A document's set holds its distinct runs of consecutive words. MinHash samples of the set are cut into
bands; documents that agree in a band are candidates. The same samples, folded into a bitmap by parity
(an odd sketch), estimate a pair's similarity from the population count of the XOR of two bitmaps, and
pairs that are clearly too far apart end there. A wider bitmap folds in the whole set: its XOR never has
more bits than the sets have different shingles, so it rules out pairs without error. All others are
compared on their full sets.

Work is bounded in large groups. Documents with equal sets are one node. Each band first links its
documents to the one that shares most bands with others, and confirmed links are contracted to components.
Then only documents outside the largest component of a band meet the band's other components. So a group
of thousands of near copies costs a few comparisons a document, while every pair that may connect two
components is still compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.bytes_of_text import LOWER, hash_spans, mix, text_slices, word_spans
from casaflow.llm.identity import KEY, NO_ID, with_key
from casaflow.operators.components import connected_components

#: Words of 64 bits in the odd sketch of a set's samples, and in that of the whole set.
SKETCH_WORDS = 4
SET_WORDS = 16
SAMPLE_BITS = [f"sample_bits{i}" for i in range(SKETCH_WORDS)]
SET_BITS = [f"set_bits{i}" for i in range(SET_WORDS)]
SKETCH = ["n_shingles", *SAMPLE_BITS, *SET_BITS]


@dataclass(frozen=True)
class Rule:
    """What counts as near: shingles of ``words`` words and a similarity of ``percent`` or more.

    With 30 bands of 5 samples, a pair at 80 percent shares no band in 7 of a million cases.
    """

    words: int = 5
    percent: int = 80
    bands: int = 30
    band_samples: int = 5

    @property
    def most_bits(self) -> int:
        """XOR bits up to which a pair may be near: five standard deviations beyond what is expected."""
        samples, bits, near = self.bands * self.band_samples, 64 * SKETCH_WORDS, self.percent / 100
        apart = samples * (1 - near) + 5 * (samples * near * (1 - near)) ** 0.5
        mean = bits / 2 * (1 - (1 - 2 / bits) ** (2 * apart))
        return int(mean + bits ** 0.5 / 2)


def estimated_similarity(xor_bits: int, samples: int, bits: int = 64 * SKETCH_WORDS) -> float:
    """The similarity at which two odd sketches are expected to differ in ``xor_bits`` bits."""
    return 1 + log(max(1 - 2 * xor_bits / bits, 1e-9)) * bits / (4 * samples)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; a shorter text is one shingle."""
    lower = LOWER[data]
    starts, ends, first = word_spans(lower, offsets)
    hashes = hash_spans(lower, starts, ends)
    runs = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        runs[:len(hashes) - k] = mix(runs[:len(hashes) - k] * np.uint64(3) + hashes[k:])
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            found.append(np.unique(runs[a:b - words + 1]))
        else:  # the hash tells such a text from a shingle that begins like it
            whole = reduce(lambda x, y: mix(x * np.uint64(5) + y), hashes[a:b, None], np.full(1, b - a, np.uint64))
            found.append(whole if b > a else whole[:0])
    return found


def odd_sketch(values: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of 64 * words bits, in which each value flips one."""
    parity = np.bincount((values % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def samples_of(found: np.ndarray, rule: Rule) -> np.ndarray:
    """MinHash samples of a set that isn't empty, one for each hash function."""
    seeds = mix(np.arange(1, rule.bands * rule.band_samples + 1, dtype=np.uint64))
    factors, shifts = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    low = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        low = np.minimum(low, (short[None, i:i + 4096] * factors[:, None] + shifts[:, None]).min(1))
    return mix(low.astype(np.uint64) + (np.arange(len(seeds), dtype=np.uint64) << np.uint64(32)))


def signatures(documents: DataFrame, rule: Rule) -> DataFrame:
    """For each document its set's size, two hashes of the whole set, its odd sketches and its band keys."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets = shingles(data, offsets, rule.words)
                samples = [samples_of(x, rule) if len(x) else x for x in sets]
                bits = np.array([np.r_[odd_sketch(x, SKETCH_WORDS), odd_sketch(y, SET_WORDS)] for x, y in zip(samples, sets, strict=True)])
                keys = [reduce(lambda x, y: mix(x * np.uint64(3) + y), x.reshape(-1, rule.band_samples).T) if len(x) else x for x in samples]
                yield pa.RecordBatch.from_pydict({
                    **{name: rows.column(name) for name in KEY},
                    "set_sum": np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64),
                    "set_mix": np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64),
                    "n_shingles": np.array([len(x) for x in sets], np.int64),
                    **{name: bits[:, i] for i, name in enumerate([*SAMPLE_BITS, *SET_BITS])},
                    "bands": pa.array([x.view(np.int64) for x in keys], pa.list_(pa.int64()))})

    longs = ", ".join(f"{name} bigint" for name in (*KEY, "set_sum", "set_mix", *SKETCH))
    return documents.select(*KEY, "text").mapInArrow(compute, f"{longs}, bands array<bigint>")


def confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, rule: Rule) -> DataFrame:
    """Those of the distinct pairs (a, b) of node ids whose full sets are near enough.

    Only documents that occur in a pair are read again, and their sets are made anew.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = [x.view(np.int64) for x in shingles(data, offsets, rule.words)]
                yield pa.RecordBatch.from_pydict({"node": rows.column("node"), "set": pa.array(found, pa.list_(pa.int64()))})

    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", *KEY), "node")
    texts = documents.select(*KEY, "text").join(used, list(KEY)).dropDuplicates(["node"]).select("node", "text")
    full = texts.mapInArrow(sets, "node bigint, set array<bigint>").checkpoint()
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (both.where(100 * common >= rule.percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _first_of_group(keyed: DataFrame, rule: Rule) -> DataFrame:
    """Each document's identity, the size of its set, and the smallest identity reachable over links."""
    signed = signatures(keyed, rule).checkpoint()
    # Documents with equal sets are one node, named by its smallest document.
    same = ["n_shingles", "set_sum", "set_mix"]
    nodes = (signed.where(F.col("n_shingles") > 0).groupBy(*same)
             .agg(F.min(F.struct(*KEY, *SAMPLE_BITS, *SET_BITS, "bands")).alias("first")).select(*same, "first.*")
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    sketches = nodes.select("node", *SKETCH)
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("node").alias("size")).where(F.col("size") > 1)
    shared = members.join(sizes, "band").checkpoint()
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub"))

    star = (shared.join(hubs.select("band", F.col("hub.node").alias("hub")), "band").where(F.col("node") != F.col("hub"))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    star = (star.join(_renamed(sketches, "x_"), F.col("a") == F.col("x_node")).join(_renamed(sketches, "y_"), F.col("b") == F.col("y_node"))
            .where(_may_be_near(rule)).select("a", "b").checkpoint())
    links = confirmed(star, nodes, keyed, rule).checkpoint()
    parts = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # A band of two holds no pair that its star has not compared.
    rest = _pairs_between_parts(shared.where(F.col("size") > 2), parts, sketches, rule).join(star, ["a", "b"], "left_anti").checkpoint()
    placed = nodes.select("node", *same, F.struct(*KEY).alias("own")).join(parts.withColumnRenamed("v", "node"), "node", "left")
    labelled = placed.withColumn("label", F.coalesce("label", "node"))
    if not rest.isEmpty():
        # What these links connect are whole components, so only components are nodes here.
        part = labelled.select("node", "label")
        bridges = (confirmed(rest, nodes, keyed, rule).join(part.toDF("a", "src"), "a").join(part.toDF("b", "dst"), "b").select("src", "dst"))
        wholes = connected_components(bridges).toDF("label", "whole")
        labelled = labelled.join(wholes, "label", "left").withColumn("label", F.coalesce("whole", "label"))
    firsts = labelled.groupBy("label").agg(F.min("own").alias("first"))
    components = labelled.join(firsts, "label").select(*same, "first")
    return (signed.select(*KEY, *same).join(components, same, "left")
            .select(*KEY, "n_shingles", F.coalesce("first", F.struct(*KEY)).alias("first")))


def near_duplicate_groups(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` says whether it is the
    row's own. Words are separated by ASCII white space, and A-Z count as a-z. Null and wordless texts
    have no shingles and no links. Rows that share a doc_id are one document if their texts are equal,
    and differ otherwise. A null doc_id stays null and orders first.
    """
    own, first = F.col(KEY[0]), F.col("first")[KEY[0]]
    no_id = F.lit(NO_ID)
    return _first_of_group(with_key(documents.select("doc_id", "text")), rule).select(
        F.nullif(own, no_id).alias("doc_id"), "n_shingles", F.nullif(first, no_id).alias("component_id"), (own == first).alias("kept"))


def drop_near_duplicates(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``documents`` with one row left of each group: the smallest by doc_id, then by a hash of the text.

    All columns pass through, and documents without words stay.
    """
    keyed = with_key(documents)
    groups = _first_of_group(keyed.select(*KEY, "text"), rule)
    firsts = groups.where(F.struct(*KEY) == F.col("first")).select(*KEY).distinct()
    return keyed.join(firsts, list(KEY), "left_semi").dropDuplicates(list(KEY)).select(*documents.columns)


def _renamed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*[F.col(name).alias(prefix + name) for name in rows.columns])


def _may_be_near(rule: Rule) -> Column:
    """Whether the sketches of x and y allow a similarity that makes a link."""
    def differing(names: list[str]) -> Column:
        return reduce(add, [F.bit_count(F.col(f"x_{name}").bitwiseXOR(F.col(f"y_{name}"))) for name in names])

    # At a similarity of p percent, (100 - p) / (100 + p) of both sets' shingles are in one set only.
    both = F.col("x_n_shingles") + F.col("y_n_shingles")
    return ((100 + rule.percent) * differing(SET_BITS) <= (100 - rule.percent) * both) & (differing(SAMPLE_BITS) <= rule.most_bits)


def _pairs_between_parts(shared: DataFrame, parts: DataFrame, sketches: DataFrame, rule: Rule) -> DataFrame:
    """Pairs that share a band, lie in different components and may be near.

    In each band, at least one side lies outside the band's largest component, and the sketches are
    compared inside the join, so only promising pairs become rows.
    """
    placed = (shared.join(parts.withColumnRenamed("v", "node"), "node", "left")
              .select("band", "node", F.coalesce("label", "node").alias("part")))
    sizes = placed.groupBy("band", "part").agg(F.count("node").alias("n"))
    largest = (sizes.groupBy("band").agg(F.max(F.struct("n", "part")).alias("top"), F.count("part").alias("parts"))
               .where(F.col("parts") > 1).select("band", F.col("top.part").alias("largest")))
    mixed = placed.join(largest, "band").join(sketches, "node")
    left, right = _renamed(mixed.where(F.col("part") != F.col("largest")), "x_"), _renamed(mixed, "y_")
    once = (F.col("y_part") == F.col("y_largest")) | (F.col("x_node") < F.col("y_node"))
    return (left.join(right, (F.col("x_band") == F.col("y_band")) & (F.col("x_part") != F.col("y_part")) & once
                      & _may_be_near(rule))
            .select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct())
