"""Pack tokenized documents into sequences of fixed length by sum-of-squares packing.

A document goes where it leaves the open sequences most evenly spread over their residual gaps:
where the sum of the squared counts of open sequences per gap becomes smallest. Documents come
longest first, and a new sequence opens only when none has room, which keeps sequences as few as
best-fit decreasing does.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.bytes_of_text import text_slices
from casaflow.llm.tokens import file_encoder

#: Pieces packed by one task. Each task leaves a few sequences short, so more is tighter.
PIECES_PER_TASK = 100_000

_NO_ROOM = np.int64(1) << 60


def place_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to capacity.

    Equal results go to the smallest gap, and equal lengths keep their order.
    """
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    n_sequences = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        here = count[length:capacity]
        # Moving a sequence from gap g to gap g - length changes the sum by 2 (count[g - length] - count[g]) + 2;
        # a full sequence is no longer open, which saves one more.
        change = 2 * (count[:capacity - length] - here) + 2
        if len(change):
            change[0] -= 1
            change[here == 0] = _NO_ROOM
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < _NO_ROOM:
            gap = length + best
            number = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, number = capacity, n_sequences
            n_sequences += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            open_with[gap - length].append(number)
            count[gap - length] += 1
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut the longer ones into pieces.

    Returns doc_id, piece, start, length and the crc32 of the piece's ids. Only the first piece of a
    document may be shorter than ``capacity``. A null text is an empty one.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, ends = encoder.texts(data, offsets)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                begins = ends + np.arange(len(ends))
                sizes = np.diff(begins)
                number = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(rows)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                stop = sizes[doc] - (number[doc] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                at = begins[doc]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                    "start": start, "length": stop - start,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at + start, at + stop, strict=True)], pa.int64())})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to pieces, which have a ``length`` from 1 to ``capacity``.

    Pieces are checkpointed, so that packing reads small rows and never repeats what made them, then
    dealt evenly over tasks by their place there: repeated rows and hot keys don't meet in one task.
    """
    held = pieces.checkpoint()
    groups = -(-held.where(F.col("length") < capacity).count() // pieces_per_task) or 1
    row = F.monotonically_increasing_id()
    dealt = held.withColumn("sequence_group", F.pmod(F.xxhash64(row), F.lit(groups)).cast("int"))
    full = F.col("length") == capacity

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = place_sum_of_squares(table.column("length").to_numpy(), capacity)
        group = table.column("sequence_group").to_numpy().astype(np.int64)
        return (table.append_column("sequence_id", pa.array((sequence * groups + group) * 2))
                .append_column("offset", pa.array(offset)).drop_columns(["sequence_group"]))

    schema = held.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    packed = dealt.where(~full).groupBy("sequence_group").applyInArrow(place, schema)
    alone = dealt.where(full).drop("sequence_group").withColumns(
        {"sequence_id": row * 2 + 1, "offset": F.lit(0).cast("bigint")})
    return packed.unionByName(alone)
