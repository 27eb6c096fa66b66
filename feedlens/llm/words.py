"""Word hashes and rolling hashes of word windows."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

#: A word is a run of characters other than these (ASCII white space), as ``bytes.split`` reads it.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; equal windows hash alike in any document."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    room = 1 << max(12, (n - 1).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_mix(hashes + np.uint64(seed)) * _powers(_BASE, room)[:n], out=sums[1:])
    return _mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, room)[: n - size + 1])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values
