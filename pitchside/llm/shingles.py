"""Word-shingle sets of whole texts, hashed a batch at a time with numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

_random = np.random.Generator(np.random.PCG64(7))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = _random.integers(1, 1 << 63, 256, np.uint64)
_VALUE[65:91] = _VALUE[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACES = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; each value keeps a result of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.cumprod(np.full(n, _BASE, np.uint64))
    down = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    return up, down


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in ``raw``, and each text's number of words.

    A word's hash is its stretch of a running polynomial sum, scaled back to
    the start of the buffer, so no step runs per word.
    """
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    up, down = _powers(1 << max(20, int(len(raw)).bit_length()))
    space = _SPACE[raw]
    first, last = np.ones(len(raw), bool), np.ones(len(raw), bool)
    first[1:], last[:-1] = space[:-1], space[1:]
    first[bounds[:-1][bounds[:-1] < len(raw)]] = True
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    start, end = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[raw] * up[:len(raw)])])
    words = mix((sums[end + 1] - sums[start]) * down[start])
    return words, np.diff(np.searchsorted(start, bounds))


def shingle_sets(raw: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``length`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words, counts = word_hashes(raw, bounds)
    full = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        full += words[i:i + len(full)] * _PLACES[i]
    full, at = mix(full), 0
    for n in counts.tolist():
        if n >= length:
            found = np.sort(full[at:at + n - length + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            yield mix((words[at:at + n] * _PLACES[:n]).sum(keepdims=True) + _PLACES[length + n])
        else:
            yield words[:0]
        at += n
