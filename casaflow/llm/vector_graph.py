"""Approximate nearest neighbours by a robust-pruned directed graph for each shard of the vectors.

Building: points enter in batches. A greedy search of the graph so far proposes neighbours, and pruning
keeps one only if no kept neighbour is much nearer to it than the point itself, which leaves edges in
all directions. Searching: a beam search walks each shard's graph from its entry point, for a block of
queries at a time, and the best of all shards win.

Equal vectors are one point of a graph that carries their smallest ids, as many as a result can hold. So
copies neither fill a neighbour list nor crowd a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GraphRule:
    """Sizes of the graphs; a longer beam finds more of the true neighbours and takes longer.

    ``slack`` relaxes the pruning: an edge goes when a kept neighbour is nearer to its end by that factor.
    """

    shard_points: int = 5_000
    query_block: int = 2_000
    degree: int = 32
    build_beam: int = 64
    search_beam: int = 128
    slack: float = 1.2
    batch: int = 250


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points met from ``entry`` by each query, nearest first, and their squared distances.

    ``edges`` holds each point's neighbours, -1 where there are fewer. Missing results are -1 at infinity.
    """
    n, rows = len(queries), np.arange(len(queries))
    squares = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)
    found = np.full((n, beam), -1, np.int64)
    away = np.full((n, beam), np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # where -1 points
    found[:, 0], open_[:, 0], seen[:, entry] = entry, True, True
    away[:, 0] = squares[entry] + own - 2 * queries @ points[entry]
    while len(rows := rows[open_[rows].any(1)]):
        at = open_[rows].argmax(1)
        open_[rows, at] = False
        near = edges[found[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        distance = squares[near] + own[rows, None] - 2 * np.einsum("ijk,ik->ij", points[near], queries[rows])
        distance[~new] = np.inf
        both = np.concatenate([away[rows], distance], 1)
        order = np.argsort(both, 1, kind="stable")[:, :beam]
        away[rows] = np.take_along_axis(both, order, 1)
        found[rows] = np.where(np.isfinite(away[rows]), np.take_along_axis(np.concatenate([found[rows], near], 1), order, 1), -1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], 1), order, 1)
    return found, away


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, rule: GraphRule) -> np.ndarray:
    """For each point in ``of``, up to ``degree`` of its candidates, near ones and in different directions."""
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == of[:, None]] = -1
    there = points[candidates]
    away = ((there - points[of][:, None]) ** 2).sum(2)
    away[candidates < 0] = np.inf
    order = np.argsort(away, 1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    there = np.take_along_axis(there, order[:, :, None], 1)
    squares = (there ** 2).sum(2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    left = np.isfinite(away)
    kept = np.full((len(of), rule.degree), -1, np.int64)
    count = np.zeros(len(of), np.int64)
    for i in range(candidates.shape[1]):
        rows = np.flatnonzero(left[:, i] & (count < rule.degree))
        kept[rows, count[rows]] = candidates[rows, i]
        count[rows] += 1
        left[rows] &= rule.slack ** 2 * between[rows, i] > away[rows]
    return kept


def build_graph(points: np.ndarray, rule: GraphRule) -> tuple[np.ndarray, int]:
    """Neighbour lists of the points and the entry point, the one nearest to their mean."""
    n = len(points)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    edges = np.full((n, rule.degree), -1, np.int64)
    others = np.random.default_rng(0).permutation(np.delete(np.arange(n), entry))
    first = 0
    while first < len(others):
        # Batches grow with the graph, so that their points find enough of it to link to.
        batch = others[first:first + max(1, min(rule.batch, first))]
        first += len(batch)
        proposed, _ = beam_search(points, edges, entry, points[batch], rule.build_beam)
        edges[batch] = robust_prune(points, batch, proposed, rule)
        # The reverse edges: each end gets its new neighbours, and is pruned again where they are too many.
        source, target = np.repeat(batch, rule.degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        ends, starts, counts = np.unique(target[order], return_index=True, return_counts=True)
        more = np.full((len(ends), counts.max()), -1, np.int64)
        more[np.repeat(np.arange(len(ends)), counts), np.arange(len(order)) - np.repeat(starts, counts)] = source[order]
        joined = np.concatenate([edges[ends], more], 1)
        over = (joined >= 0).sum(1) > rule.degree
        edges[ends[~over]] = -np.sort(-joined[~over], 1)[:, :rule.degree]
        for part in np.array_split(np.flatnonzero(over), -(-int(over.sum()) // rule.batch) or 1):
            if len(part):
                edges[ends[part]] = robust_prune(points, ends[part], joined[part], rule)
    return edges, entry


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows that take part: finite, complete and not all zero."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding"))
            .where(finite & F.exists("embedding", lambda x: x != 0)))


def index_shards(vectors: DataFrame, neighbours: int, rule: GraphRule = GraphRule()) -> DataFrame:
    """One row per shard with its points, their ids and their graph, for usable vectors.

    Vectors of different lengths never share a shard. Each distinct vector keeps its ``neighbours`` + 1
    smallest ids, which is all that a result can show of it.
    """
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = (vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= neighbours + 1)
              .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint())
    shards = -(-points.count() // rule.shard_points) or 1

    def build(table: pa.Table) -> pa.Table:
        dimension = table.column("dimension")[0].as_py()
        exact = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, dimension)
        ids = np.full((len(exact), neighbours + 1), -1, np.int64)
        for row, own in enumerate(table.column("ids").to_pylist()):
            ids[row, :len(own)] = own
        edges, entry = build_graph(exact.astype(np.float32), rule)
        return pa.table({"dimension": pa.array([dimension], pa.int32()), "entry": pa.array([entry], pa.int32()),
                         "points": [exact.tobytes()], "ids": [ids.tobytes()], "edges": [edges.astype(np.int32).tobytes()]})

    return (points.withColumns({"dimension": F.size("embedding"), "shard": F.pmod(F.xxhash64("embedding"), F.lit(shards))})
            .groupBy("dimension", "shard").applyInArrow(build, "dimension int, entry int, points binary, ids binary, edges binary"))


def nearest(vectors: DataFrame, is_query, neighbours: int = 10, rule: GraphRule = GraphRule()) -> DataFrame:
    """The ``neighbours`` nearest other vectors of each query row, by Euclidean distance.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Returns query_id, rank
    (from 1), vec_id and score, the distance in double precision; equal distances go to the smaller id.
    Rows whose vector is null, all zero or holds a null or non-finite value take no part, and neither do
    null ids. A repeated row is one row. Fewer candidates give fewer results.
    """
    usable = usable_vectors(vectors)
    index = index_shards(usable, neighbours, rule).checkpoint()
    queries = usable.where(is_query).distinct().checkpoint()
    n_blocks = -(-queries.count() // rule.query_block) or 1
    blocks = (queries.groupBy(F.size("embedding").alias("query_dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("embedding")).alias("query_points")).drop("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                dimension = row["dimension"].as_py()
                exact = np.frombuffer(row["points"].as_py(), np.float64).reshape(-1, dimension)
                edges = np.frombuffer(row["edges"].as_py(), np.int32).reshape(len(exact), -1)
                ids = np.frombuffer(row["ids"].as_py(), np.int64).reshape(len(exact), -1)
                query_ids = row["query_ids"].values.to_numpy()
                wanted = row["query_points"].values.to_numpy().reshape(-1, dimension)
                for first in range(0, len(wanted), rule.batch):
                    own, part = query_ids[first:first + rule.batch], wanted[first:first + rule.batch]
                    # The query itself may be among the points found.
                    beam = max(rule.search_beam, neighbours + 1)
                    found, _ = beam_search(exact.astype(np.float32), edges, row["entry"].as_py(), part.astype(np.float32), beam)
                    score = np.sqrt(((exact[found] - part[:, None]) ** 2).sum(2))
                    score[found < 0] = np.inf
                    candidate = ids[found]
                    score = np.where((candidate >= 0) & (candidate != own[:, None, None]), score[:, :, None], np.inf)
                    candidate, score = candidate.reshape(len(own), -1), score.reshape(len(own), -1)
                    order = np.lexsort((candidate, score))[:, :neighbours]
                    score, candidate = np.take_along_axis(score, order, 1), np.take_along_axis(candidate, order, 1)
                    real = np.isfinite(score)
                    yield pa.RecordBatch.from_pydict({"query_id": np.repeat(own, real.sum(1)), "vec_id": candidate[real], "score": score[real]})

    # Every shard meets every block of queries, a few rows on both sides, so that no query misses a shard.
    met = index.join(blocks, F.col("dimension") == F.col("query_dimension"))
    hits = met.repartition(F.xxhash64("points", "query_ids")).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
