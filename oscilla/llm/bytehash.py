"""Vectorised hashing over the bytes of many texts at once.

Texts reach Python tasks as Arrow columns, whose bytes already lie end to end in one
buffer. Every helper here works on such a run of bytes with numpy, so the cost is a few
arithmetic passes per byte and no Python object per word or substring.

There are two kinds of 64-bit hashes. ``run_hash`` tells words and other pieces apart. ``range_hash``
serves overlapping windows: it is a polynomial modulo 2**64 with a fixed odd base, so the hash of any
range is a subtraction of running sums. Long strings that collide under such a polynomial are known
for every base, so use it only for windows of a few hundred bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
CHUNK_BYTES = 1 << 18
LONG_RUN = 64

_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _table(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & MASK, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for ``i < n``; grown on demand and reused."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers, _inverse = _table(BASE, size), _table(pow(BASE, -1, 1 << 64), size)
    return _powers[:n], _inverse[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums ``H`` with ``H[i]`` covering the first ``i`` bytes."""
    p, _ = powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * p, out=out[1:])
    return out


def range_hash(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, equal for equal bytes wherever they lie."""
    _, inv = powers(len(h))
    return mix((h[end] - h[start]) * inv[start])


def run_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, key: int = 0) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end`` (not empty), equal for equal bytes wherever they lie.

    Runs of up to eight bytes never collide with others of their length. Longer ones are mixed eight bytes at a time, and those
    over ``LONG_RUN`` bytes get a BLAKE2 digest. ``key`` selects one of many such functions.
    """
    size = end - start
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    out = mix(size.astype(np.uint64) + np.uint64(key))
    live = slice(None)
    for done in range(0, LONG_RUN, 8):
        left = np.minimum(size[live] - done, 8).astype(np.uint64)
        out[live] = mix(out[live] ^ (lanes[start[live] + done] << (np.uint64(64) - np.uint64(8) * left)))
        live = np.flatnonzero((size > done + 8) & (size <= LONG_RUN))
        if not len(live):
            break
    secret = key.to_bytes(8, "little")
    for i in np.flatnonzero(size > LONG_RUN).tolist():
        out[i] = int.from_bytes(blake2b(data[start[i]:end[i]], digest_size=8, key=secret).digest(), "little")
    return out


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column of non-null strings into runs of whole texts of about ``limit`` bytes.

    Yields ``(row, offsets, data)``: the first row of the run, the byte offset of each text
    within the run (one more than texts), and the run's bytes. One longer text is a run alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, ends[row:stop + 1] - ends[row], data[ends[row]:ends[stop]]
        row = stop


def word_ranges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes that stay inside one text: starts, ends and text indexes.

    ``is_word`` has one flag for each of the 256 byte values.
    """
    inside = is_word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    start[first] = inside[first]
    end[last] = inside[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(offsets, starts, "right") - 1


def byte_flags(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags for the 256 byte values: true inside the inclusive ``ranges``."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The six characters that count as blank: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = byte_flags((0x20, 0x20), (0x09, 0x0D))
