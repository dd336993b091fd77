"""Hash every word of a batch of texts at once with numpy.

Words are maximal runs of bytes other than space and ``\\x09-\\x0D``, with A-Z lowered. The
hash of a word is a 64-bit polynomial over a random code per byte, taken as a difference of
prefix sums, so a batch costs a few array passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes and texts hashed in one go: bounds the working arrays to about 100 MB.
SLICE_BYTES, SLICE_ROWS = 1 << 21, 1 << 12

_BASE = 0x9E3779B97F4A7C1B  # odd, so that powers can be inverted modulo 2**64
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@lru_cache(1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    inside = np.ones(256, dtype=bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return codes, inside


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse."""
    def up(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return up(_BASE), up(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``max_bytes`` (at least one row each); NULL is empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + max_bytes, "right"))))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every word of ``texts`` (no NULLs), in text order."""
    return located_words(texts)[:2]


def located_words(texts: pa.Array, inside_table: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """``(row, hash, first, end)`` of every word of ``texts`` (no NULLs), in text order.

    ``first`` and ``end`` are byte positions in the texts put together. ``inside_table`` tells for each of the
    256 bytes whether it belongs to words; by default all do but white space.
    """
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    cuts = cuts.astype(np.int64)
    n = int(cuts[-1] - cuts[0])
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    raw = np.frombuffer(data, np.uint8)[cuts[0]:cuts[-1]]
    cuts = cuts - cuts[0]
    codes, no_space = _byte_tables()
    inside = (no_space if inside_table is None else inside_table)[raw]
    edge = np.zeros(n + 1, dtype=bool)  # a text ends before this byte
    edge[cuts] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    size = 1 << max(16, int(n).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * power[:n], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * inverse[first])
    return np.searchsorted(cuts, first, "right") - 1, hashes, first, last
