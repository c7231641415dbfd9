"""A full-text index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] if step < n else 0
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n:
            return order
        step *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, with one pass over the symbol's bits."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.bits = max(1, int(size - 1).bit_length())
        self.zeros_before, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            zero = (symbols >> bit) & 1 == 0
            self.zeros_before.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            self.zeros.append(int(self.zeros_before[-1][-1]))
            symbols = np.concatenate([symbols[zero], symbols[~zero]])
        self.first = self._follow(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    def _follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(reversed(range(self.bits))):
            before = self.zeros_before[level][places]
            places = np.where((symbols >> bit) & 1 == 0, before, self.zeros[level] + places - before)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._follow(symbols, places) - self.first[symbols]


class FMIndex:
    """Index of a sequence of symbols from 1 to ``size`` - 1, in which 0 separates runs."""

    SAMPLING = 8

    def __init__(self, symbols: np.ndarray, size: int):
        # The end of the text is a symbol of its own, below the separators.
        text, size = np.append(symbols + 1, 0), size + 1
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last, size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.sampled = order % self.SAMPLING == 0
        self.samples = order[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that begin with each pattern; rows are padded at the end."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last))
        alive = np.arange(len(patterns))
        for place in reversed(range(patterns.shape[1])):
            now = alive[lengths[alive] > place]
            symbol = patterns[now, place] + 1
            low[now] = self.smaller[symbol] + self.tree.rank(symbol, low[now])
            high[now] = self.smaller[symbol] + self.tree.rank(symbol, high[now])
            alive = alive[low[alive] < high[alive]]
        high[high < low] = low[high < low]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: steps back in the text until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        going = np.flatnonzero(~self.sampled[rows])
        while len(going):
            symbol = self.last[rows[going]]
            rows[going] = self.smaller[symbol] + self.tree.rank(symbol, rows[going])
            steps[going] += 1
            going = going[~self.sampled[rows[going]]]
        return self.samples[self.sample_number[rows]] + steps
