"""Word shingles of a text as 64-bit hashes, computed with numpy.

Words are runs of characters other than white space (space and U+0009 to
U+000D) after lower-casing A-Z. A text's set holds the hash of every run of
``width`` words; a text with fewer words has its whole sequence as one.
"""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_POWERS = _powers(_BASE, _BLOCK)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for texts of n bytes."""
    if n <= _BLOCK:
        return _POWERS[:n], _INVERSES[:n]
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def word_hashes(lowered: bytes) -> np.ndarray:
    """One hash per word: a polynomial in the word's bytes modulo 2**64, from prefix sums."""
    data = np.frombuffer(lowered, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    powers, inverses = _grown(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_set(lowered: bytes, width: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text already lower-cased."""
    words = word_hashes(lowered)
    if not len(words):
        return words
    size = min(width, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        hashes = mix(hashes + words[k : len(words) - size + 1 + k])
    return np.unique(hashes)
