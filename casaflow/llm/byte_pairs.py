"""Byte-level BPE from a table of ranks, with a segment tree over the byte positions of each piece.

A leaf holds the rank of the pair that begins at its position, and every inner node the smaller of
its two children, so the leftmost pair of lowest rank is found from the root. A merge changes three
leaves, the pair's and those of its live neighbours, and the nodes above them. Pieces of like length
are worked on together: each step merges one pair in every piece that still has one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.bytes_of_text import gather_runs, text_slices
from casaflow.llm.tokens import ChunkEncoder

#: Splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int32).max
#: Leaves of the trees held at a time.
_LEAVES = 1 << 21


class BytePairs:
    """Encodes and decodes by a rank file: lines of a base64 token and its rank, which is its id."""

    def __init__(self, rank_lines: list[bytes]):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines)}
        self.size = max(self.ranks.values()) + 1
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        names = [b""] * self.size
        for token, rank in self.ranks.items():
            names[rank] = token
        self.token_bytes = _Runs(names)
        self.decimals = _Runs([b"%d " % i for i in range(self.size)])
        split = regex.compile(SPLIT_PATTERN)

        def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
            pieces = [split.findall(chunk) for chunk in chunks]
            ids, lengths = self.encode_pieces([piece.encode() for piece in chain.from_iterable(pieces)])
            before = np.r_[0, np.cumsum(lengths)]
            return ids, np.diff(before[np.r_[0, np.cumsum([len(x) for x in pieces])]])

        self.texts = ChunkEncoder(encode).texts

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; _NONE where it makes no token or an id is missing (-1)."""
        keys = left * self.size + right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[place] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[place], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and how many each piece has."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                found[i] = (whole,)
            else:
                by_width.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, members in by_width.items():
            step = max(1, _LEAVES >> bits)
            for first in range(0, len(members), step):
                part = members[first:first + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], 1 << bits), strict=True):
                    found[i] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        sizes = np.array([len(p) for p in pieces])
        rows = np.arange(len(pieces))
        held = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        # Position ``width`` stands for "no neighbour"; its id is -1 and stays so.
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        inside = np.arange(width) < sizes[:, None]
        ids[:, :width][inside] = self.of_byte[held[inside]]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        after[rows, sizes - 1] = width
        before = np.tile(np.r_[width, np.arange(width)], (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), _NONE, np.int32)
        tree[:, width:] = self.rank_of(ids[:, :-1], ids[:, 1:])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < _NONE]):
            lowest = tree[rows, 1]
            node = np.ones(len(rows), np.int64)
            for _ in range(width.bit_length() - 1):
                node *= 2
                node += tree[rows, node] != lowest
            at = node - width
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at] = lowest
            ids[rows, gone] = -1
            after[rows, at] = right
            before[rows, right] = at
            self._set(tree, rows, gone, np.full(len(rows), _NONE, np.int32), width)
            self._set(tree, rows, at, self.rank_of(ids[rows, at], ids[rows, right]), width)
            some = left < width
            self._set(tree, rows[some], left[some], self.rank_of(ids[rows[some], left[some]], ids[rows[some], at[some]]), width)
        kept = ids >= 0
        flat, ends = ids[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, ranks: np.ndarray, width: int) -> None:
        """Point update of one leaf in each row."""
        node = at + width
        tree[rows, node] = ranks
        for _ in range(width.bit_length() - 1):
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class _Runs:
    """A byte string for each id, joined for many ids at once."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return gather_runs(self.data, self.starts[ids], self.lengths[ids]).tobytes()


_coders: dict[bytes, BytePairs] = {}


def encode_and_decode(documents: DataFrame, rank_lines: list[bytes]) -> DataFrame:
    """Encode every whole text and decode its ids again; both come back as sha256 digests.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids with single spaces between them) and
    decoded_sha256 (of the decoded bytes). A null text is an empty one. ``rank_lines`` travel with the
    job, so tasks need no file.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hashlib.sha256(b"\n".join(rank_lines)).digest()
        if name not in _coders:
            _coders[name] = BytePairs(rank_lines)
        coder = _coders[name]
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, ends = coder.texts(data, offsets)
                own = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": np.diff(ends),
                    "ids_sha256": [hashlib.sha256(coder.decimals.join(x)[:-1]).hexdigest() for x in own],
                    "decoded_sha256": [hashlib.sha256(coder.token_bytes.join(x)).hexdigest() for x in own]})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
