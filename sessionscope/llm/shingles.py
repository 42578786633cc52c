"""Word shingles of whole Arrow batches, hashed with numpy.

Words are runs of anything but ASCII white space; A to Z compare without case.
A document's set holds the 54-bit hashes of its distinct runs of ``width``
words.  A text with fewer words has its whole word sequence as its one
shingle; a text without words (null, empty, blank) has an empty set.

All texts of a slice are hashed at once from Arrow's own byte buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

HASH_BITS = 54
SLICE_BYTES = 2_000_000  # text hashed at once; a longer text is a slice of its own

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A to Z as a to z
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into (first row, part) of about ``most`` bytes and 1024 rows at most."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, min(start + 1024, int(np.searchsorted(ends, before + most, side="right"))))
        yield start, texts.slice(start, end - start)
        start = end


@dataclass
class Words:
    """The words of several texts: how many each text has, and every word's hash, length and bytes."""

    counts: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    raw: np.ndarray


def words_of(texts: pa.Array, apart: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of each text; null is empty.

    ``apart`` says of each byte value whether it separates words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.flatnonzero(~apart[raw])
    if not len(inside):
        return Words(np.zeros(len(texts), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), raw[:0])
    first = np.zeros(len(raw) + 1, bool)
    first[bounds[:-1]] = True  # a word ends with its text
    begins = np.empty(len(inside), bool)
    begins[0] = True
    begins[1:] = (np.diff(inside) > 1) | first[inside[1:]]
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    power = np.full(int(lengths.max()), _STEP, np.uint64)
    power[0] = 1
    raw = raw[inside]
    hashes = mix(np.add.reduceat(_BYTE[raw] * np.multiply.accumulate(power)[place], starts))
    return Words(np.diff(np.searchsorted(inside[starts], bounds)), hashes, lengths, raw)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(set size per text, the sorted distinct shingle hashes of each text in turn)."""
    found = words_of(texts)
    n_words, words = found.counts, found.hashes
    n_runs = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    total = int(n_runs.sum())
    if not total:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), n_runs)
    run = np.arange(total) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    at = np.repeat(np.cumsum(n_words) - n_words, n_runs) + run
    left = np.repeat(n_words, n_runs) - run
    shingle = np.zeros(total, np.uint64)
    for i in range(width):
        word = words[np.minimum(at + i, len(words) - 1)] + np.uint64(i + 1)
        shingle = np.where(left > i, mix(shingle * _STEP + word), shingle)
    # The row above, the hash below: one sort orders and pairs up all texts of the slice.
    keyed = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | shingle >> np.uint64(64 - HASH_BITS))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    sizes = np.bincount((keyed >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))
    return sizes, (keyed & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
