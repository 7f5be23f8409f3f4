"""Token ids in directly addressable codes: any token can be read without decoding its neighbours.

An id is split into chunks of LEVEL_BITS, lowest first. Level 0 holds the first chunk of every id,
level 1 the second chunk of those that have one, and so on. A bitmap beside each level says which
ids continue, and a rank directory counts the set bits before every RANK_STEP positions, so that the
place of an id's next chunk is one count away.

A segment is one such sequence with the documents it covers. Segments are rows of a Parquet table, in
ascending document order: Spark's writers commit them whole, on any store, and a lost executor's
segments are simply written again.

Layout of a segment's ``codes`` (little-endian): the number of ids as uint64, then for each level the
chunks (one byte each), the continuation bitmap (one bit each, lowest bit first, padded to 8 bytes) and
the rank directory (uint32 for each RANK_STEP positions). The last level has chunks only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from casaflow.llm.bytes_of_text import text_slices
from casaflow.llm.tokens import file_encoder

LEVEL_BITS = 8
LEVELS = 4
RANK_STEP = 512
#: Ids in a segment before it is closed; a longer document makes a longer segment.
SEGMENT_IDS = 1 << 20

SEGMENT_SCHEMA = pa.schema([
    ("range", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("starts", pa.list_(pa.int64())), ("codes", pa.binary())])


def encode_ids(ids: np.ndarray) -> bytes:
    """The codes of a sequence of ids below 2**32."""
    rest = np.asarray(ids, np.uint32)
    parts = [np.uint64(len(rest)).tobytes()]
    for level in range(LEVELS):
        parts.append((rest & 0xFF).astype(np.uint8).tobytes())
        if level == LEVELS - 1 or not len(rest):
            break
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        parts.append(bits.tobytes() + bytes(-len(bits) % 8))
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        parts.append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
        rest = rest[more] >> LEVEL_BITS
    return b"".join(parts)


class TokenCodes:
    """Reads ids out of ``encode_ids`` bytes, one at a time or in runs."""

    def __init__(self, codes: bytes):
        self.size = length = int(np.frombuffer(codes, np.uint64, 1)[0])
        self.levels: list[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]] = []
        at = 8
        for level in range(LEVELS):
            if not length:
                break
            chunks = np.frombuffer(codes, np.uint8, length, at)
            at += length
            if level == LEVELS - 1:
                self.levels.append((chunks, None, None))
                break
            n_bits = -(-length // 64) * 8
            bits = np.frombuffer(codes, np.uint8, n_bits, at)
            at += n_bits
            ranks = np.frombuffer(codes, np.uint32, -(-length // RANK_STEP), at)
            at += ranks.nbytes
            self.levels.append((chunks, bits, ranks))
            tail = (len(ranks) - 1) * RANK_STEP
            length = int(ranks[-1]) + int(np.bitwise_count(bits[tail // 8:]).sum())

    def _rank(self, level: int, position: int) -> int:
        """Continuing ids before a position of a level."""
        _, bits, ranks = self.levels[level]
        block = position // RANK_STEP
        whole = int(np.bitwise_count(bits[block * RANK_STEP // 8:position // 8]).sum())
        rest = int(bits[position // 8]) & ((1 << position % 8) - 1) if position % 8 else 0
        return int(ranks[block]) + whole + rest.bit_count()

    def __getitem__(self, position: int) -> int:
        """One id; reads at most RANK_STEP bits of each level."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[position]) << (LEVEL_BITS * level)
            if bits is None or not bits[position // 8] >> (position % 8) & 1:
                break
            position = self._rank(level, position)
        return value

    def run(self, start: int, stop: int) -> np.ndarray:
        """The ids from start up to stop, without touching others."""
        out = np.zeros(max(0, stop - start), np.uint32)
        where = np.arange(len(out))
        for level, (chunks, bits, _) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(LEVEL_BITS * level)
            if bits is None:
                break
            more = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start].view(bool)
            where = where[more]
            start = self._rank(level, start)
            stop = start + len(where)
        return out


def write_token_segments(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize every whole text and write its ids, ``end_id`` last, as segments below ``path``.

    ``documents`` needs doc_id and text; other columns are ignored. Documents are range-partitioned by
    doc_id, so ranges ascend, and so do segments within a range. A null text is an empty one (its end id
    remains), null ids come first, and rows that share a doc_id stay apart, ordered by their text. An
    empty table gives an empty one.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer)
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        before = size = 0
        range_id = None

        def close() -> pa.RecordBatch:
            firsts = np.cumsum([0] + [len(ids) for _, ids, _ in held])
            return pa.RecordBatch.from_pylist([{
                "range": range_id, "before": before, "n_ids": size, "doc_ids": [d for docs, _, _ in held for d in docs],
                "starts": np.concatenate([starts + first for (_, _, starts), first in zip(held, firsts[:-1], strict=True)]),
                "codes": encode_ids(np.concatenate([ids for _, ids, _ in held]))}], SEGMENT_SCHEMA)

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                range_id = rows.column("range")[0].as_py()
                ids, ends = encoder.texts(data, offsets)
                held.append((rows.column("doc_id").to_pylist(), np.insert(ids, ends[1:], end_id), ends[:-1] + np.arange(len(rows))))
                size += len(ids) + len(rows)
                if size >= SEGMENT_IDS:
                    yield close()
                    held, before, size = [], before + size, 0
        if held:
            yield close()

    keys = ["doc_id", F.xxhash64("text")]
    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("range", F.spark_partition_id())
     .mapInArrow(segments, from_arrow_schema(SEGMENT_SCHEMA))
     .write.mode("errorifexists").parquet(path))


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read segments back: each document's place in the whole sequence, its length and its ids' crc32.

    The ranges' sizes, one row for each task that wrote, are summed in one place and broadcast.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                codes = TokenCodes(row["codes"].as_py())
                starts = row["starts"].values.to_numpy()
                ends = np.r_[starts[1:], codes.size]
                ids = codes.run(0, codes.size).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values, "start": starts + row["before"].as_py(), "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())})

    segments = spark.read.parquet(path)
    ranges = (segments.groupBy("range").agg(F.sum("n_ids").alias("total"))
              .select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("range_start")))
    return (segments.join(F.broadcast(ranges), "range")
            .select((F.col("before") + F.col("range_start")).alias("before"), "doc_ids", "starts", "codes")
            .mapInArrow(digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
