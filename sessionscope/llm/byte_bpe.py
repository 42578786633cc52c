"""Byte-level BPE: texts to token ids and back.

The vocabulary comes from a rank file (base64 token and rank per line).  The
``tokenizers`` library works on characters, so every byte is written as a
printable character of its own; the merge list is derived from the ranks.
Texts come in Arrow batches.  They are cut into pieces (words with their
space, numbers, marks), and as merges never cross a piece, the library encodes
each distinct piece once and the texts are put together from a table.

Decoding looks every id up in the byte table.  A token may end inside a
character: ``token_offsets`` counts a character for the token that holds its
first byte, and ``decode`` returns bytes, which are whole characters again
once all tokens are joined.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .shingles import slices

# Contractions, then a word, a number or marks with the space before, then white space.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"""

DECODED_TOGETHER = 1_000_000  # tokens


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be handed to the functions below."""
    with open(path, "rb") as f:
        return f.read()


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@lru_cache(2)
def _tokens(ranks: bytes) -> list[bytes]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    by_id = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


@lru_cache(2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(the bytes of all tokens in turn, where each token begins there, its length)."""
    tokens = _tokens(ranks)
    sizes = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@lru_cache(2)
def merging(ranks: bytes):
    """The ``tokenizers`` model that merges the adjacent pair of lowest rank first."""
    from tokenizers.models import BPE

    table = byte_characters()
    rank_of = {token: i for i, token in enumerate(_tokens(ranks)) if token}
    written = {token: "".join(table[b] for b in token) for token in rank_of}
    merges = []
    for token in rank_of:  # in order of rank
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(a, b) for a, b in halves if a in rank_of and b in rank_of]
        known.sort(key=lambda pair: (rank_of[pair[0]], rank_of[pair[1]]))
        merges += [(written[a], written[b]) for a, b in known]
    return BPE({written[t]: i for t, i in rank_of.items()}, merges, ignore_merges=True)


class TextEncoder:
    """Encodes texts by way of their distinct pieces, which it remembers between calls."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT, remembered: int = 500_000):
        self.pieces = regex.compile(pattern).findall
        self.merged = merging(ranks).tokenize
        self.table = dict(enumerate(byte_characters()))
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens per text, the ids of all texts in turn)."""
        found = [self.pieces(text) for text in texts]
        if len(self.row) > self.remembered:
            self._forget()
        new = list(set().union(*found).difference(self.row))
        if new:
            ids = [[t.id for t in self.merged(piece.encode().decode("latin-1").translate(self.table))] for piece in new]
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])
        rows = np.fromiter(map(self.row.__getitem__, chain.from_iterable(found)), np.int64)
        sizes = self.ends[rows + 1] - self.ends[rows]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        last = np.cumsum([len(x) for x in found], dtype=np.int64)
        return np.diff(upto[last], prepend=0), self.ids[_ranges(self.ends[rows], sizes)]


@lru_cache(2)
def text_encoder(ranks: bytes, pattern: str = SPLIT) -> TextEncoder:
    return TextEncoder(ranks, pattern)


def _lists(lengths: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.concatenate([[], *lengths]))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([[], *values]).astype(np.int32)))


def encode(text: Column, ranks: bytes, pattern: str = SPLIT) -> Column:
    """Token ids of each text, as array<int>; null and empty texts have none."""
    shared = _shared(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(shared.value, pattern)
        found = [encoder(part.to_pylist()) for _, part in slices(texts)]
        return _lists([x for x, _ in found], [x for _, x in found])

    return ids(F.coalesce(text, F.lit("")))


def decode(token_ids: Column, ranks: bytes) -> Column:
    """The bytes that a list of token ids stands for, as binary."""
    shared = _shared(ranks)

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        table, starts, sizes = _token_bytes(shared.value)
        lists = pa.concat_arrays([lists])
        counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        ids = lists.flatten().to_numpy()
        # A piece of the list at a time, as every byte needs some memory while it is looked up.
        parts = [table[_ranges(starts[part], sizes[part])] for part in (ids[i : i + DECODED_TOGETHER] for i in range(0, len(ids), DECODED_TOGETHER))]
        upto = np.concatenate([[0], np.cumsum(sizes[ids])])
        ends = upto[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([table[:0], *parts]))])

    return joined(token_ids)


def token_offsets(token_ids: Column, ranks: bytes) -> Column:
    """Where each token begins in its text, in characters."""
    shared = _shared(ranks)

    @F.arrow_udf("array<int>")
    def begins(lists: pa.Array) -> pa.Array:
        # Bytes 0x80 to 0xBF continue a character that an earlier byte began.
        opened = np.array([sum(b & 0xC0 != 0x80 for b in t) for t in _tokens(shared.value)])
        found = []
        for x in lists:
            counts = opened[x.values.to_numpy()] if x.is_valid else np.zeros(0, int)
            found.append(np.cumsum(counts) - counts)
        return _lists([np.array([len(x) for x in found])], found)

    return begins(token_ids)


def _shared(ranks: bytes):
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession().sparkContext.broadcast(ranks)
