"""Suffix arrays by induced sorting, one bucket at a time."""

from __future__ import annotations

import numpy as np

from shelfline.llm.grams import run_hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one counts as such."""
    ends = np.flatnonzero(text[1:] != text[:-1])
    starts = np.append(0, ends + 1)
    values = text[starts]
    return np.repeat(np.append(values[:-1] < values[1:], True), np.diff(np.append(starts, len(text))))


def _hand_on(items: np.ndarray, text: np.ndarray, wanted: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Put the wanted suffixes just before ``items`` at the end of their buckets, in equal order."""
    before = items[items > 0] - 1
    before = before[wanted[before]]
    if not len(before):
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
    for a, b in zip([0, *cuts], [*cuts, len(first)]):
        buckets[first[a]].append(before[a:b])


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, letters: int) -> np.ndarray:
    """Sort all suffixes, given the leftmost smaller ones in order.

    Suffixes larger than their successor follow from left to right, the others from right to
    left. Each bucket is passed on as a whole; what falls into the same bucket again is next.
    """
    none = np.zeros(0, np.int64)
    starts = np.searchsorted(text[leftmost], np.arange(letters + 1))
    larger = ~smaller
    ahead: list[list[np.ndarray]] = [[] for _ in range(letters)]
    for letter in range(letters):
        at = 0
        while at < len(ahead[letter]):
            at += 1
            _hand_on(ahead[letter][at - 1], text, larger, ahead)
        _hand_on(leftmost[starts[letter] : starts[letter + 1]], text, larger, ahead)
    behind: list[list[np.ndarray]] = [[] for _ in range(letters)]
    behind[0].append(np.array([len(text) - 1]))
    for letter in reversed(range(letters)):
        at = 0
        while at < len(behind[letter]):
            at += 1
            _hand_on(behind[letter][at - 1], text, smaller, behind)
        for part in reversed(ahead[letter]):
            _hand_on(part[::-1], text, smaller, behind)
    return np.concatenate([none, *(p for a, b in zip(ahead, behind) for p in (*a, *(x[::-1] for x in reversed(b))))])


def suffix_array(text: np.ndarray, letters: int, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` by their first ``depth`` letters at least.

    ``text`` holds numbers below ``letters`` and ends with its only 0. The substrings between
    leftmost smaller suffixes are sorted by a first induction and numbered. Their number is too
    large for buckets of single letters, so the text of numbers is sorted by doubling.
    """
    smaller = smaller_than_next(text)
    is_leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    places = np.flatnonzero(is_leftmost)
    by_letter = places[np.argsort(text[places], kind="stable")]
    order = induce(text, smaller, by_letter, letters)
    order = order[is_leftmost[order]]
    ends = np.minimum(np.append(places[1:], len(text) - 1) + 1, len(text))
    number = np.zeros(len(text), np.int64)
    number[places] = np.arange(len(places))
    which = number[order]
    hashes = run_hashes(text, places, ends)[which]
    lengths = (ends - places)[which]
    new = np.append(False, (hashes[1:] != hashes[:-1]) | (lengths[1:] != lengths[:-1]))
    rank = np.zeros(len(places), np.int64)
    rank[which] = np.cumsum(new)
    step = 1
    while 2 * step < 2 * depth and rank.max(initial=0) + 1 < len(rank):
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return induce(text, smaller, places[np.argsort(rank, kind="stable")], letters)
