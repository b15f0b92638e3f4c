"""Suffix order of a byte array by induced sorting, and common prefixes of neighbours in it.

Suffixes are classified as smaller (S) or larger (L) than the one after them. The
leftmost S positions of each run cut the text into substrings; once their order
is known, one pass up and one pass down over the first bytes puts all suffixes in
order. Each pass handles all suffixes of a bucket that are known so far at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one counts as smaller."""
    n = len(text)
    changes = np.r_[text[1:] != text[:-1], True]
    next_change = np.minimum.accumulate(np.where(changes, np.arange(n), n)[::-1])[::-1]
    return text < np.r_[text, np.iinfo(text.dtype).max][next_change + 1]


def _push(buckets: list[list[np.ndarray]], places: np.ndarray, symbols: np.ndarray) -> None:
    """Append places to the buckets of their symbols, keeping their order."""
    if len(places) == 0:
        return
    order = np.argsort(symbols, kind="stable")
    places, symbols = places[order], symbols[order]
    cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    for symbol, part in zip(symbols[np.r_[0, cuts]].tolist(), np.split(places, cuts)):
        buckets[symbol].append(part)


def _scan(text: np.ndarray, wanted: np.ndarray, symbols: range, first: list[list[np.ndarray]],
          then: list[np.ndarray]) -> list[np.ndarray]:
    """Put the wanted suffixes in order, each found from the suffix one byte shorter.

    In every bucket the suffixes found so far are read first, then those in `then`.
    """
    done = [np.empty(0, np.int64)] * len(first)
    for symbol in symbols:
        found, new = [], first[symbol]
        while new:
            found += new
            before = np.concatenate(new) - 1
            before = before[before >= 0]
            before = before[wanted[before]]
            start = text[before]
            own = start == symbol
            new = [before[own]] if own.any() else []
            _push(first, before[~own], start[~own])
        if found:
            done[symbol] = np.concatenate(found)
        before = then[symbol] - 1
        before = before[before >= 0]
        before = before[wanted[before]]
        _push(first, before, text[before])
    return done


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    n = int(text.max()) + 1
    by_symbol: list[list[np.ndarray]] = [[] for _ in range(n)]
    _push(by_symbol, seeds, text[seeds])
    seeded = [np.concatenate(b) if b else np.empty(0, np.int64) for b in by_symbol]
    larger = _scan(text, ~smaller, range(n), [[] for _ in range(n)], seeded)
    last = [[] for _ in range(n)]
    last[int(text[-1])].append(np.array([len(text) - 1]))
    falling = _scan(text, smaller, range(n - 1, -1, -1), last, [part[::-1] for part in larger])
    return np.concatenate([part for pair in zip(larger, falling) for part in (pair[0], pair[1][::-1])])


def _named_order(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names, comparing at least `depth` names."""
    rank, step = names, 1
    while step < depth and rank.max() + 1 < len(rank):
        after = np.r_[rank[step:] + 1, np.zeros(min(step, len(rank)), rank.dtype)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def suffix_order(text: np.ndarray, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray], depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of at least their first `depth` symbols.

    `text` holds small whole numbers and ends in a 0 that occurs nowhere else;
    `hashes` gives equal numbers for equal spans of it.
    """
    smaller = smaller_than_next(text)
    seeds = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]])
    if len(seeds) < 2:
        return _induce(text, smaller, np.array([len(text) - 1]))
    order = _induce(text, smaller, seeds)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    order = order[is_seed[order]]
    number = np.zeros(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    ends = np.minimum(np.r_[seeds[1:], len(text) - 1] + 1, len(text))
    at = number[order]
    same = (hashes(seeds, ends)[at], (ends - seeds)[at])
    changed = (same[0][1:] != same[0][:-1]) | (same[1][1:] != same[1][:-1])
    names = np.empty(len(seeds), np.int64)
    names[at] = np.r_[0, np.cumsum(changed)]
    # a substring between two seeds has at least two symbols
    return _induce(text, smaller, seeds[_named_order(names, depth // 2 + 1)])


def common_prefixes(order: np.ndarray, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, limit: int) -> np.ndarray:
    """For each suffix, at its place in the text, the prefix it shares with the one before it in `order`.

    Lengths are counted up to `limit`; all spans of that length must lie inside the text.
    """
    before, own = order[:-1], order[1:]
    shared = np.zeros(len(own), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        fits = shared + step <= limit
        a, b = before + shared, own + shared
        more = np.where(fits, step, 0)
        shared += np.where(fits & (hashes(a, a + more) == hashes(b, b + more)), step, 0)
        step //= 2
    permuted = np.zeros(size, np.int64)
    permuted[own] = shared
    return permuted
