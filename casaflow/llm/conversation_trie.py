"""The prefix trie of conversations, with totals of every subtree, by time-forward processing.

Conversations that open with the same turns share the nodes of those turns, so a trainer can compute them once.
A node is a distinct sequence of first turns. It gets its totals from its children: nodes are sorted in reverse
level order, each one leaves its totals for its parent in a priority queue, and the parent, which comes later,
takes them out.

Nodes that many conversations share are few. The others hang below them in subtrees, each with a bounded number
of conversations; these are dealt to shards and worked through in parallel. What the roots of the subtrees pass
up is then added up for each parent, and one more pass over the few shared nodes completes the totals.
"""

from __future__ import annotations

import hashlib
import heapq
import marshal
import tempfile
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.llm.mixing import count_words
from casaflow.session import work_dir

#: Messages that a queue holds in memory; beyond that it writes sorted runs.
QUEUE_ROOM = 200_000
NODE = ["depth", "node_a", "node_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
_WALK_IN = [*NODE, "up_a", "up_b", "is_top", "conv_id", "n_convs", "n_words", *TOTALS]
_WALK_OUT = ("depth int, node_a bigint, node_b bigint, up_a bigint, up_b bigint, conv_id bigint, parent_conv_id bigint, "
             "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
_OUT_NAMES = [part.split()[0] for part in _WALK_OUT.split(", ")]


class SpillingQueue:
    """A priority queue of tuples, smallest first, that moves to sorted runs on disk what exceeds its room.

    The runs belong to one task: they have no name, vanish with the process, and a task that is run again
    writes its own.
    """

    def __init__(self, room: int = QUEUE_ROOM):
        self._room, self._heap, self._runs = room, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._room:
            run = tempfile.TemporaryFile()
            for kept in sorted(self._heap):
                marshal.dump(kept, run)
            run.seek(0)
            self._heap = []
            self._advance(run)

    def _advance(self, run) -> None:
        try:
            heapq.heappush(self._runs, (marshal.load(run), run.fileno(), run))
        except EOFError:
            run.close()

    def pop_below(self, limit: tuple) -> Iterator[tuple]:
        """Take out all items smaller than ``limit``, in order."""
        while True:
            in_memory = bool(self._heap) and (not self._runs or self._heap[0] <= self._runs[0][0])
            if in_memory and self._heap[0] < limit:
                yield heapq.heappop(self._heap)
            elif not in_memory and self._runs and self._runs[0][0] < limit:
                item, _, run = heapq.heappop(self._runs)
                self._advance(run)
                yield item
            else:
                return


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come in reverse level order.

    A node's row is ready when its parent is reached, which knows the parent's conversation. Rows of top
    nodes, whose parent is in another pass, go out without it.
    """
    waiting = SpillingQueue()
    schema = pa.schema([(name, pa.int32() if name == "depth" else pa.int64()) for name in _OUT_NAMES])
    for batch in batches:
        ready = []
        for depth, a, b, up_a, up_b, is_top, conv_id, n_convs, n_words, *totals in zip(*[batch[c].to_pylist() for c in _WALK_IN]):
            n_children, n_leaves, saved = totals
            # Keys ascend in reverse level order: the deepest parents come first.
            for key in waiting.pop_below((-depth, a, b + 1)):
                child = key[3:]
                ready.append((depth + 1, child[0], child[1], a, b, child[2], conv_id, *child[3:]))
                n_children += 1
                n_leaves += child[5]
                saved += child[6]
            row = (conv_id, n_convs, n_children, n_leaves or 1, saved + (n_convs - 1) * n_words)
            if is_top:
                ready.append((depth, a, b, up_a, up_b, row[0], None, *row[1:]))
            else:
                waiting.push((1 - depth, up_a, up_b, a, b, *row))
        columns = zip(*ready) if ready else [[] for _ in schema]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring ids of one node to texts, at most one for each node and batch."""
    for batch in batches:
        blocks: dict[tuple, list[int]] = {}
        for a, b, conv_id in zip(*[batch[c].to_pylist() for c in ("node_a", "node_b", "conv_id")]):
            blocks.setdefault((a, b), []).append(conv_id)
        yield pa.record_batch({
            "node_a": pa.array([a for a, _ in blocks], pa.int64()), "node_b": pa.array([b for _, b in blocks], pa.int64()),
            "first_id": pa.array([ids[0] for ids in blocks.values()], pa.int64()),
            "ids": pa.array([",".join(map(str, ids)) for ids in blocks.values()], pa.string())})


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose texts come in order."""
    node, digest = None, None

    def finished(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch({"node_a": pa.array([n[0] for n, _ in done], pa.int64()),
                                "node_b": pa.array([n[1] for n, _ in done], pa.int64()),
                                "ends_sha256": pa.array([d for _, d in done], pa.string())})

    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch[c].to_pylist() for c in ("node_a", "node_b", "ids")]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield finished(done)
    if node is not None:
        yield finished([(node, digest.hexdigest())])


def ends_digests(ends: DataFrame) -> DataFrame:
    """One row per node with the SHA-256 of the ids of the conversations that end there, ascending.

    Ids are sorted and written out in many tasks, also those of one node; what remains for one task is to
    hash their joined texts.
    """
    ranged = ends.repartitionByRange("node_a", "node_b", "conv_id").sortWithinPartitions("node_a", "node_b", "conv_id")
    texts = ranged.select("node_a", "node_b", "conv_id").mapInArrow(_joined_ids, "node_a bigint, node_b bigint, first_id bigint, ids string")
    together = texts.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "first_id")
    return together.mapInArrow(_hashed_ids, "node_a bigint, node_b bigint, ends_sha256 string")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, from 0, with its node and the one above.

    A node's name is 128 bits: the exclusive or of the hashes of its turns and their places.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), count_words(text).alias("n_words"), F.lit(True).alias("said"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint")))
    starts = ids.distinct().withColumns({"n_words": F.lit(0).cast("bigint"), "said": F.lit(False)})
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "a", "b")
    steps = said.unionByName(starts, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
    own = {c: F.when(F.col("said"), F.xxhash64("depth", c)).otherwise(F.lit(0)) for c in ("a", "b")}
    steps = steps.select("conv_id", "turn", "role", "said", "depth", "n_words", "a", "b", own["a"].alias("own_a"), own["b"].alias("own_b"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({f"node_{c}": F.bit_xor(f"own_{c}").over(so_far) for c in ("a", "b")})
    return steps.select("conv_id", *NODE, *[F.col(f"node_{c}").bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in ("a", "b")], "n_words")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` needs conv_id, turn, role and text. ``conversations`` may name further conv_ids, which have no
    turns. A subtree with at most ``shard_members`` conversations stays in one shard; by default this is the
    square root of their number, which keeps both the shards and the nodes above them small.

    A node is named by its smallest conversation (conv_id) and its depth. The other columns are parent_conv_id,
    the conv_id of its parent; n_convs, the conversations that start with it; n_children; n_leaves, the childless
    nodes in its subtree; saved_tokens, the words that needn't be processed again in its subtree, as each node's
    last turn serves all its conversations at once; and ends_sha256, a hash of the ascending, comma-joined ids of
    the conversations that end with it.

    * Null roles and texts are empty ones. Turns without a number come first; turns with equal numbers are
      ordered by role and then by a hash of the text. Repeated rows are repeated turns.
    * Rows without a conv_id are left out; other columns don't matter.
    * Without conversations there are no nodes, not even the empty one.
    """
    work_dir(turns.sparkSession)
    steps = _steps(turns, conversations).checkpoint()
    nodes = steps.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"), F.min("n_words").alias("n_words")).checkpoint()
    n_convs = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    members = isqrt(n_convs) if shard_members is None else shard_members
    is_shared = (F.col("n_convs") > members) | (F.col("depth") == 0)
    # At most one shared node for every ``members`` rows of steps, so a broadcast of them stays small.
    shared = nodes.where(is_shared)
    names = F.broadcast(shared.select(*NODE))
    tops = (steps.join(names, NODE, "left_anti").groupBy("conv_id")
            .agg(F.min(F.struct(*NODE)).alias("top")).select("conv_id", "top.*").withColumnsRenamed({c: f"top_{c}" for c in NODE}))
    none = {c: F.lit(0).cast("bigint") for c in TOTALS}
    own = (nodes.where(~is_shared).join(tops, "conv_id").withColumns(none)
           .withColumn("is_top", F.col("depth") == F.col("top_depth")))
    sharded = own.repartition("top_node_a", "top_node_b").sortWithinPartitions(F.col("depth").desc(), "node_a", "node_b")
    below = sharded.select(*_WALK_IN).mapInArrow(_walk, _WALK_OUT).checkpoint()
    roots = below.where(F.col("parent_conv_id").isNull())
    passed_up = roots.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = shared.join(passed_up, NODE, "left").fillna(0, TOTALS).withColumn("is_top", F.col("depth") == 0)
    above = (top.repartition(1).sortWithinPartitions(F.col("depth").desc(), "node_a", "node_b")
             .select(*_WALK_IN).mapInArrow(_walk, _WALK_OUT))
    parents = F.broadcast(shared.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("up_a"),
                                        F.col("node_b").alias("up_b"), F.col("conv_id").alias("shared_parent")))
    complete = (below.join(parents, ["depth", "up_a", "up_b"], "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).select(*_OUT_NAMES))
    ends = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    found = complete.union(above).join(ends_digests(ends), ["node_a", "node_b"], "left")
    return found.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", *TOTALS,
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
