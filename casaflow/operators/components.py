"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of an undirected graph with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; the result has ``v`` and ``label``. Each round
    first links every vertex's larger neighbours to its smallest one, then its smaller neighbours and
    itself. Components keep connected and end as stars around their smallest vertex, after a number of
    rounds that grows with the logarithm of the graph's size. The loop ends when a round changes no edge.
    Smallest neighbours come from partial aggregations and are joined back, so a vertex with very many
    edges never becomes one group; each round is checkpointed.
    """
    edges = _larger_first(edges.select("src", "dst")).checkpoint()
    before = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.where(F.col("dst") > F.col("src")).join(nearest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = _larger_first(large).checkpoint()
        nearest = large.groupBy("src").agg(F.min("dst").alias("low"))
        joined = large.join(nearest, "src")
        small = (joined.where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(nearest.select("src", F.col("low").alias("dst"))))
        small = _larger_first(small).checkpoint()
        after = _summary(small)
        if after == before:
            stars = small.select(F.col("src").alias("v"), F.col("dst").alias("label"))
            return stars.union(small.select(F.col("dst").alias("v"), F.col("dst").alias("label")).distinct())
        edges, before = small, after


def _larger_first(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _summary(edges: DataFrame) -> tuple:
    """Count and sums of two hashes, which tell sets of edges apart."""
    hashes = [F.sum(F.xxhash64("src", "dst", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("src"), *hashes).first())
