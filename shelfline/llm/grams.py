"""Hashes of words, word n-grams and runs of letters, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xBF58476D1CE4E5B9)
NEXT_WORD = np.uint64(0x94D049BB133111EB)

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def run_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``letters`` from a start up to an end."""
    powers, inverses = _powers_up_to(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers[: len(letters)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word: A-Z lower-cased, words split at ASCII white space."""
    raw = _lower[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_space[raw]
    edges = np.flatnonzero(np.diff(inside))
    return run_hashes(raw, edges[::2], edges[1::2])


def distinct_grams(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; of a shorter text, one of all its words."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = grams * NEXT_WORD + words[i : len(words) - n + 1 + i]
    return np.unique(_mixed(grams))
