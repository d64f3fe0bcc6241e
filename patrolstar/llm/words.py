"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a run of characters other than space and U+0009 to U+000D.  All
functions work on the UTF-8 bytes of many documents at once, so the cost per
word is a few numpy operations and memory is bounded by the slice size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# Spans are hashed so many bytes at a time, with tables of as many powers that
# every worker process keeps.  The hashes do not depend on it.
HASHED_BYTES = 128 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Power sums over longer spans than this can cancel out, however the base is chosen.
LONGEST_SUMMED = 256

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, HASHED_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are disjoint and ascending."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
        high = ends[j - 1]
        up, down = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * up[:high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        i = j
    out = mix(out)
    for i in np.flatnonzero(ends - starts > LONGEST_SUMMED).tolist():
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


class TextSlice:
    """Bytes of consecutive documents; `offsets[i]:offsets[i + 1]` is document i."""

    def __init__(self, first: int, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.first, self.n = first, len(texts)
        raw = texts.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None
                     else np.zeros(0, np.uint8))
        self.offsets = offsets - offsets[0]

    def lower_case(self) -> None:
        """Lower-case A-Z only."""
        self.data = LOWER[self.data]

    def split(self) -> None:
        """Find the words: `starts`, `ends` in bytes, and per document the
        index of its first word in `word_offsets`."""
        inside = ~WHITE[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = self.offsets[1:-1]
        at = edge[edge < len(inside)]
        starts[at] = inside[at]
        before = edge[edge > 0] - 1
        ends[before] = inside[before]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.word_offsets = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.word_offsets)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def release_memory() -> None:
    """Give freed memory back to the system.  Worker processes are kept for
    later tasks, and what they hold counts against their executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about `max_bytes`; every row is
    whole, and a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + max_bytes, "right")) - 1)
        yield TextSlice(row, texts.slice(row, stop - row))
        release_memory()
        row = stop


def gram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words inside one document, and the index of
    each run's first word.  `offsets` bounds each document's words."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:size].copy()
    for j in range(1, n):
        h *= _STEP
        h += words[j:j + size]
    limit = np.repeat(offsets[1:], np.diff(offsets))[:size]
    at = np.flatnonzero(np.arange(size) + n <= limit)
    return mix(h[at]), at
