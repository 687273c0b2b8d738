"""Words of many documents at once, found and hashed with array operations.

The operators that look at every word of the corpus share this: it takes the
raw UTF-8 bytes of an Arrow batch and works on a slice of whole documents at a
time, so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # small enough for the arrays of a slice to stay in the CPU's cache
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of a slice of documents, in order."""

    data: np.ndarray  # the slice's bytes after mapping; 0 outside words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # index of each document's first word, and the total


def word_bytes() -> np.ndarray:
    """Byte table for lower-cased words of digits, letters and all non-ASCII
    characters; every other byte maps to 0 and separates words."""
    table = np.arange(256, dtype=np.uint8)
    upper = np.arange(ord("A"), ord("Z") + 1)
    letters = np.r_[ord("0") : ord("9") + 1, ord("a") : ord("z") + 1, 0x80:0x100]
    table[upper] = upper + 32
    table[np.setdiff1d(np.arange(256), np.r_[letters, upper])] = 0
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def document_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first document, bytes, document bounds) of runs of whole
    documents of about SLICE_BYTES; a longer document is a run of its own."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE_BYTES, side="right")) - 1)
        yield lo, raw[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def find_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Split a slice from ``document_slices`` into words by a byte table."""
    data = table[data]
    n = len(data)
    inside = data != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _powers(max(2 * SLICE_BYTES, 1 << n.bit_length()))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(data * power[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(out)


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of a value of each word, by document."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), dtype=values.dtype), np.cumsum(values, axis=0)])
    return sums[first[1:]] - sums[first[:-1]]


def word_slices(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``document_slices``, with long documents cut between words, so that one
    document may come in several slices, each of bounded size."""
    for lo, data, bounds in document_slices(texts):
        while len(data) > SLICE_BYTES:  # a single document
            gaps = np.flatnonzero(table[data[:SLICE_BYTES]] == 0)
            cut = int(gaps[-1]) if len(gaps) and gaps[-1] else SLICE_BYTES + int(np.argmin(table[data[SLICE_BYTES:]]))
            if table[data[cut]]:
                break  # one word up to the end
            yield lo, data[:cut], np.array([0, cut])
            data = data[cut:]
            bounds = np.array([0, len(data)])
        yield lo, data, bounds
