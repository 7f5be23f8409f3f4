"""Tokenize whole texts by encoding each distinct chunk of text once.

Byte-level BPE splits a text before it merges anything, and some of those splits can be told
from two neighbouring bytes: before a space that a visible character follows, and on both sides
of a single line feed between visible characters. Text between such places encodes on its own, so its
ids are looked up, and only chunks not met before reach the tokenizer. Chunks are told apart by a
64-bit hash.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from casaflow.llm.bytes_of_text import gather_runs, hash_spans

#: Chunks remembered by a Python worker before it starts afresh; about 30 bytes each.
REMEMBERED = 4_000_000
#: Chunks encoded in one call at most; a call costs more than a short chunk.
JOINED = 64
_SPACE, _LINE_FEED = 32, 10
#: First bytes that are surely no white space: visible ASCII, and the lead byte of accented Latin letters.
_VISIBLE = ((np.arange(256) > 32) & (np.arange(256) < 127)) | (np.arange(256) == 0xC3)
_VISIBLE_END = (np.arange(256) > 32) & (np.arange(256) < 127)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a chunk begins: every text's start, and the safe places inside texts."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        here, after = data[:-1], data[1:]
        cut[:-2] |= (here == _SPACE) & _VISIBLE[after]
        breaks = _VISIBLE_END[here] & (after == _LINE_FEED)
        cut[1:-1] |= breaks
        cut[2:-1] |= breaks[:-1] & _VISIBLE[after[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class ChunkEncoder:
    """Ids of whole texts from the ids of their chunks.

    ``encode`` takes new chunks and returns all their ids in order and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many of them come before each text (one more at the end)."""
        starts = chunk_starts(data, offsets)
        ends = np.r_[starts[1:], len(data)] if len(starts) else starts
        codes, keys = pd.factorize(hash_spans(data, starts, ends))
        place = self._places(keys, codes, data, starts, ends)
        lengths = self.lengths[place][codes]
        ids = gather_runs(self.ids, self.starts[place][codes], lengths)
        before = np.r_[0, np.cumsum(lengths)]
        return ids, before[np.searchsorted(starts, offsets)]

    def _places(self, keys, codes, data, starts, ends) -> np.ndarray:
        """Where each distinct chunk is remembered, after encoding the new ones."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if known.all():
            return place
        example = np.empty(len(keys), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        flat, lengths = self.encode([raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in example[new]])
        all_keys = np.r_[self.keys, keys[new]]
        order = np.argsort(all_keys, kind="stable")
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths][order]
        self.lengths = np.r_[self.lengths, lengths][order]
        self.ids = np.r_[self.ids, flat]
        self.keys = all_keys[order]
        return np.searchsorted(self.keys, keys)


def _can_follow(chunk: str) -> bool:
    """Whether a chunk encodes on its own after any other text: it begins with a space and a visible character."""
    return chunk[:1] == " " and ("!" <= chunk[1:2] <= "~" or "\u00C0" <= chunk[1:2] <= "\u00FF")


_encoders: dict[str, ChunkEncoder] = {}


def file_encoder(path: str) -> ChunkEncoder:
    """The encoder of a ``tokenizers`` JSON file; one for each Python worker, kept between tasks.

    Special tokens in a text are ordinary text, and none are added.
    """
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        # A byte-level vocabulary writes each byte of a token as one character.
        vocabulary = tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        widths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
            firsts = [i for i, x in enumerate(chunks) if i % JOINED == 0 or not _can_follow(x)]
            joined = ["".join(chunks[a:b]) for a, b in pairwise([*firsts, len(chunks)])]
            found = [x.ids for x in tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
            ends = np.cumsum([len(x.encode()) for x in chunks])
            return ids, np.diff(np.searchsorted(np.cumsum(widths[ids]), ends, "right"), prepend=0)

        _encoders[path] = ChunkEncoder(encode)
    return _encoders[path]


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
