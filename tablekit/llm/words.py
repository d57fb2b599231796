"""Words of whole texts as 64-bit hashes, computed on byte arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  Works on one
text at a time with a fixed number of array passes, so there is no per-word Python.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD += 1
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ORDER = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], dtype=np.uint64)
_powers = {int(_BASE): np.ones(1, np.uint64), int(_BASE_INVERSE): np.ones(1, np.uint64)}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown by doubling and kept for later texts."""
    table = _powers[int(base)]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(int(base), len(table), 1 << 64))])
        _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit scrambling of hash values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[raw]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_FOLD[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(raw))[starts])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is a single shingle of all its words."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * _ORDER[i % len(_ORDER)] + words[i : len(words) - width + 1 + i])
    return total
