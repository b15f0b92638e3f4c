"""A small network that predicts a word from the words on both sides of it.

The vectors of the two words before and the two words after pass through one
hidden layer. The output is a binary tree with the words as leaves: each split
has a logistic unit, and the product along a word's path is its probability, so
probabilities add up to one over any number of words without visiting them all.

Tasks train copies of the network on their own texts. A copy's changes are then
averaged, each row of parameters weighted by how much a task had to teach it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OFFSETS = (-2, -1, 1, 2)
WIDTH = 14
BIAS, SEEN = WIDTH, WIDTH + 1  # columns after a row's weights: its bias, and its squared gradients so far
RATE = 0.15
STEP_WORDS = 16384
FEW_RUNS = 64  # so few sums are faster as products of long slices


def split_tree(mass: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Root, next split below and above each split, and each split's log-odds of going above.

    Split m parts the leaves before m from leaf m and those after it, at about
    half of their mass. 0 stands for a single leaf.
    """
    sums = np.r_[0.0, np.cumsum(mass + 0.5)]
    below, above = np.zeros((2, len(mass)), np.int32)
    odds = np.zeros(len(mass), np.float32)

    def cut(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        middle = np.searchsorted(sums, (sums[first] + sums[end]) / 2)
        return np.where(end - first > 1, np.clip(middle, first + 1, np.maximum(end - 1, first + 1)), 0)

    first, end = np.array([0]), np.array([len(mass)])
    split = cut(first, end)
    root = int(split[0])
    while (inner := split > 0).any():
        first, end, split = first[inner], end[inner], split[inner]
        below[split], above[split] = cut(first, split), cut(split, end)
        odds[split] = np.log((sums[end] - sums[split]) / (sums[split] - sums[first]))
        first, end, split = np.r_[first, split], np.r_[split, end], np.r_[below[split], above[split]]
    return root, below, above, odds


def _pair(offset: int, n: int) -> tuple[slice, slice]:
    """Places that have a word `offset` further on, and the places of those words."""
    before, after = max(0, -offset), max(0, offset)
    return slice(before, max(before, n - after)), slice(after, max(after, n - before))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


@dataclass
class WordNetwork:
    """The tree of splits and one table of parameters: word vectors, split units, then the hidden layer."""

    root: int
    below: np.ndarray
    above: np.ndarray
    table: np.ndarray

    @classmethod
    def untrained(cls, mass: np.ndarray) -> WordNetwork:
        """Random word vectors; every word has the probability `mass` gives it, whatever is around it."""
        root, below, above, odds = split_tree(mass)
        n, rng = len(mass), np.random.default_rng(10)
        table = np.zeros((2 * n + len(OFFSETS) * WIDTH + 1, WIDTH + 2), np.float32)
        table[:n, :WIDTH] = rng.normal(0, 0.5, (n, WIDTH))
        table[n:2 * n, BIAS] = odds
        table[2 * n:-1, :WIDTH] = rng.normal(0, 0.3, (len(OFFSETS) * WIDTH, WIDTH))
        return cls(root, below, above, table)

    def _hidden(self, words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the words themselves, and the hidden layer made from the words around each.

        The hidden layer has the columns of a row of parameters: a one meets the bias, a zero the last column.
        """
        own = self.table.take(words, axis=0)[:, :WIDTH]
        mixers = self.table[2 * len(self.below):-1, :WIDTH].reshape(len(OFFSETS), WIDTH, WIDTH)
        out = np.repeat(self.table[-1:, :WIDTH], len(words), axis=0)
        for offset, mixer in zip(OFFSETS, mixers):
            here, there = _pair(offset, len(words))
            out[here] += (own[there] @ mixer) * (doc[here] == doc[there])[:, None]
        hidden = np.zeros((len(words), WIDTH + 2), np.float32)
        hidden[:, BIAS] = 1
        np.tanh(out, out=hidden[:, :WIDTH])
        return own, hidden

    def log_probabilities(self, words: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """log P(word | the words around it in its document) for every place."""
        order = np.argsort(words, kind="stable")
        given, ordered = self._hidden(words, doc)[1].take(order, axis=0), words[order]
        units = self.table[len(self.below):]
        logs, place = np.zeros(len(words)), np.arange(len(words) if self.root else 0)
        split = np.full(len(place), self.root)
        while len(place):
            z = np.einsum("ij,ij->i", given, units.take(split, axis=0))
            up = ordered >= split
            z = np.where(up, -z, z)
            logs[place] -= np.maximum(z, 0) + np.log(1 + np.exp(-np.abs(z)))
            split = np.where(up, self.above.take(split), self.below.take(split))
            inner = split > 0
            if not inner.all():
                place, split, ordered, given = place[inner], split[inner], ordered[inner], given.compress(inner, axis=0)
        found = np.empty(len(words))
        found[order] = logs
        return found

    def _learn(self, rows: np.ndarray, grads: np.ndarray) -> None:
        """One AdaGrad step for different rows, each with one step size; the last column of `grads` is zero."""
        now = self.table.take(rows, axis=0)
        now[:, SEEN] += np.einsum("ij,ij->i", grads, grads) / WIDTH
        now -= grads * (RATE / np.sqrt(now[:, SEEN] + 1e-8))[:, None]
        self.table[rows] = now

    def _learn_units(self, n: int, splits: np.ndarray, starts: np.ndarray, wrong: np.ndarray, given: np.ndarray) -> None:
        """Add up the gradients of each run of places at one split, and take a step for its unit."""
        if len(starts) <= FEW_RUNS:
            ends = [*starts[1:], len(wrong)]
            sums = np.array([wrong[a:b] @ given[a:b] for a, b in zip(starts, ends)])
        else:
            sums = np.add.reduceat(wrong[:, None] * given, starts)
        used = splits > 0
        self._learn(n + splits[used], sums[used])

    def train(self, words: np.ndarray, doc: np.ndarray) -> None:
        """Learn from all places, STEP_WORDS at a time; the ends of a step count as a document's ends."""
        for at in range(0, len(words) if self.root else 0, STEP_WORDS):
            self._step(words[at:at + STEP_WORDS], doc[at:at + STEP_WORDS])

    def _step(self, words: np.ndarray, doc: np.ndarray) -> None:
        n = len(self.below)
        own, hidden = self._hidden(words, doc)
        # in word order the places below one split are neighbours, so their gradients add up run by run
        order = np.argsort(words, kind="stable")
        first = ordered = words[order]
        given = hidden.take(order, axis=0)
        errors, place, split = np.zeros_like(given), np.arange(len(words)), np.full(len(words), self.root)
        found = errors  # of the places still followed; those at their word rest at split 0, whose unit stays zero
        while len(place):
            unit, up = self.table.take(n + split, axis=0), ordered >= split
            wrong = 1 / (1 + np.exp(-np.einsum("ij,ij->i", given, unit))) - up
            wrong = (wrong * (split > 0)).astype(np.float32)
            unit *= wrong[:, None]
            found += unit
            starts = _run_starts(split)
            self._learn_units(n, split[starts], starts, wrong, given)
            split = np.where(up, self.above.take(split), self.below.take(split))
            inner = split > 0
            if np.count_nonzero(inner) < 0.7 * len(inner):
                errors[place] = found
                place, split, ordered = place[inner], split[inner], ordered[inner]
                given, found = given.compress(inner, axis=0), found.compress(inner, axis=0)
        back = np.empty((len(words), WIDTH), np.float32)
        back[order] = errors[:, :WIDTH]
        back *= 1 - hidden[:, :WIDTH] ** 2
        around = np.zeros((len(words), WIDTH + 2), np.float32)
        layer = np.zeros((len(self.table) - 2 * n, WIDTH + 2), np.float32)
        layer[-1, :WIDTH] = back.sum(0)
        for k, offset in enumerate(OFFSETS):
            here, there = _pair(offset, len(words))
            part, rows = back[here] * (doc[here] == doc[there])[:, None], slice(k * WIDTH, (k + 1) * WIDTH)
            layer[rows, :WIDTH] = own[there].T @ part
            around[there, :WIDTH] += part @ self.table[2 * n:][rows, :WIDTH].T
        starts = _run_starts(first)
        self._learn(first[starts], np.add.reduceat(around.take(order, axis=0), starts))
        self._learn(np.arange(2 * n, len(self.table)), layer)
