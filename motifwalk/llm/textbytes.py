"""Words and rolling hashes over the UTF-8 bytes of Arrow string columns.

All functions work on whole columns at once: a column is one byte array and the
bounds of its texts. Hashes are Rabin-Karp hashes modulo 2^64 with an odd base,
so the hash of any range comes from two prefix sums; each is mixed at the end
so that all its bits are usable.

Modulo a power of two, some long texts share their hash whatever the base: the
Thue-Morse word of 1024 letters and its complement are the shortest. So ranges of
512 bytes and more are hashed modulo a prime as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LONG_BYTES = 512
PRIME, PRIME_BASE = (1 << 31) - 1, 1_355_082_247
#: Words are runs of bytes other than space and the control characters from tab to carriage return.
WORD_BYTE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2^64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_hashes(items: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Entry i, of one more than items, belongs to the first i of them; values: those that items stand for."""
    total = np.zeros(len(items) + 1, np.uint64)
    if values is None:
        total[1:] = items
    else:
        np.take(values, items, out=total[1:])
    total[1:] *= powers(BASE, len(items))
    return np.cumsum(total, out=total)


def range_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end); equal ranges get equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(total))[starts])


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime."""
    return x % np.uint64(PRIME)


def _prime_powers(n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, _reduced(found * np.uint64(pow(PRIME_BASE, len(found), PRIME)))])
    return found


def byte_range_hashes(data: np.ndarray, total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end) of bytes, whose prefix hashes are ``total``."""
    found = range_hashes(total, starts, ends)
    long = np.flatnonzero(ends - starts >= LONG_BYTES)
    if len(long):
        sizes = np.concatenate([[0], np.cumsum(ends[long] - starts[long])])
        factors, values = _prime_powers(int(np.diff(sizes).max())), BYTE_VALUE >> np.uint64(33)
        for first, after, _, own in slices(np.empty(0, np.uint8), sizes):
            some = long[first:after]
            terms = _reduced(values[data[positions(starts[some], ends[some])]] * factors[positions(np.zeros(len(some), np.int64), np.diff(own))])
            found[some] = mix(found[some] + _reduced(np.add.reduceat(terms, own[:-1])))
    return found


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and the n + 1 bounds of the n texts."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    data, bounds, at = [], [np.zeros(1, np.int64)], 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        _, offsets, raw = chunk.buffers()
        own = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data.append(np.frombuffer(raw, np.uint8)[own[0] : own[-1]] if raw else np.empty(0, np.uint8))
        bounds.append(own[1:] - own[0] + at)
        at = int(bounds[-1][-1])
    return np.concatenate(data) if data else np.empty(0, np.uint8), np.concatenate(bounds)


def slices(data: np.ndarray, bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about so many bytes together, so that work on them stays in the processor's cache."""
    first, n = 0, len(bounds) - 1
    while first < n:
        after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        own = bounds[first : after + 1]
        yield first, after, data[own[0] : own[-1]], own - own[0]
        first = after


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 bounds of each text's words among them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[filled] = inside[1:-1][filled]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[last] = inside[1:-1][last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return byte_range_hashes(data, prefix_hashes(data, BYTE_VALUE), starts, ends)


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of so many items that lie within one text; bounds are those of the texts' items."""
    return positions(bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1]))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n items lie in a window that begins at one of the distinct starts."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change, out=change)[:-1] > 0


def positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, end), one range after the other."""
    counts = ends - starts
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true items within each text, and the bounds of each text's runs."""
    before, after = np.zeros(len(mask), bool), np.zeros(len(mask), bool)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(mask & ~before)
    return starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, bounds)


def strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """An Arrow column of the texts (or binary values) that the bounds cut from the bytes."""
    large = {pa.string(): pa.large_string(), pa.binary(): pa.large_binary()}[kind]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(large, len(bounds) - 1, buffers).cast(kind)
