"""Vectorised 64-bit hashes of words, bytes and their n-grams, computed inside tasks with numpy."""
from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15
WORD64 = (1 << 64) - 1
BYTE_HASHES = np.array([xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return h ^ (h >> np.uint64(29))


WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, n at least; they grow with the longest text seen."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 2 * n)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
    return _powers


def distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    h = np.sort(h)
    return h[np.r_[True, h[1:] != h[:-1]]] if len(h) else h


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last; words are runs of anything but ASCII white space."""
    edge = np.flatnonzero(np.diff(np.r_[True, WHITE[np.frombuffer(text, np.uint8)], True]))
    return edge[::2], edge[1::2]


def word_hashes(text: bytes, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Hash of each word of the text.

    Running sums of byte hashes times powers of BASE give each word's polynomial as a difference, which
    the inverse power moves to the word's own start.
    """
    start, end = bounds or word_bounds(text)
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = powers(len(text) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_HASHES[np.frombuffer(text, np.uint8)] * up[: len(text)])]
    return mix((sums[end] - sums[start]) * down[start])


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive items of h; empty if there are fewer than n.

    The polynomial hash of a + b items is built from those of a and of b, so n items take about
    2 log2(n) passes.
    """
    if len(h) < n:
        return np.empty(0, np.uint64)
    total, length, part, size = None, 0, h, 1
    while True:
        if n & size:
            if total is None:
                total, length = part, size
            else:
                m = len(h) - length - size + 1
                total = total[:m] * np.uint64(pow(BASE, size, 1 << 64)) + part[length : length + m]
                length += size
        if length == n:
            return mix(total)
        part = part[: len(part) - size] * np.uint64(pow(BASE, size, 1 << 64)) + part[size:]
        size *= 2


def sliding_min(h: np.ndarray, m: int) -> np.ndarray:
    """Smallest of each m consecutive values (len(h) >= m)."""
    size = 1
    while 2 * size <= m:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return h if size == m else np.minimum(h[: len(h) - (m - size)], h[m - size :])
