"""Words, lines and word windows of whole Arrow text batches, as NumPy arrays.

Texts stay in Arrow's one contiguous byte buffer. Words are byte ranges of it,
and a hash of any range comes from prefix sums of a polynomial modulo 2**64,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD = ~SPACE

_CHUNK = 1 << 21
_MASK = (1 << 64) - 1


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with at most ``limit`` text bytes each; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    i, done = 0, 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(i, j - i)
        i, done = j, int(ends[j - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts (one more entry than texts); NULL is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``offsets``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more entry than texts).

    A word is a longest run of bytes that ``table`` marks; it never crosses into the next text.
    """
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHash:
    """64-bit hashes of byte ranges; equal bytes give equal hashes in every process. ``seed`` picks the function."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self._value = rng.integers(1, _MASK, 256, np.uint64)
        self._base = int(rng.integers(1, 1 << 62)) * 4 + 3
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            for name, base in (("_up", self._base), ("_down", pow(self._base, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges, which come in order and don't overlap."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            first = int(starts[i])
            j = max(i + 1, int(np.searchsorted(ends, first + _CHUNK, "right")))
            part = data[first : int(ends[j - 1])]
            self._powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self._value[part] * self._up[: len(part)], out=total[1:])
            s, e = starts[i:j] - first, ends[i:j] - first
            out[i:j] = mix((total[e] - total[s]) * self._down[s] + (e - s).astype(np.uint64))
            i = j
        return out


def windows(hashes: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every ``size`` consecutive values, by first value, across text borders (see ``inner_windows``)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(factor)
        out += hashes[k : k + n]
    return mix(out)


def inner_windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts that keep ``size`` words inside one text, and the text each belongs to."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text], text


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n + size + 1)[: n + size + 1]
    depth = np.cumsum(change)
    depth[size:] -= np.cumsum(change)[:-size]
    return depth[:n] > 0


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a[i]``-``b[i]``, and for each the smallest node that links lead to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(u):
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        apart = low != high
        u, v, low, high = u[apart], v[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up
    return nodes, nodes[root]
