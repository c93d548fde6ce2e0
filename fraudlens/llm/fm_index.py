"""A compressed-text index for exact phrase search: suffix order, wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; symbol 0 separates texts.

    Separators count as all different, ordered by position, so no comparison
    runs past one. Ranks double the compared length each time, and only
    suffixes that are still tied are sorted again.
    """
    n, cuts = len(symbols), np.flatnonzero(symbols == 0)
    keys = symbols + len(cuts)
    keys[cuts] = np.arange(len(cuts))
    order = np.argsort(keys, kind="stable")
    tied, length = np.arange(n), 0
    rank = np.zeros(n, np.int64)
    major, minor = keys[order], np.zeros(n, np.int64)
    while len(tied):
        first = np.ones(len(tied), bool)
        first[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        heads = np.flatnonzero(first)
        sizes = np.diff(heads, append=len(tied))
        rank[order[tied]] = np.repeat(tied[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        length = max(1, 2 * length)
        at = order[tied]
        major, minor = rank[at], rank[at + length] if len(at) else at
        again = np.argsort(major * n + minor, kind="stable")
        order[tied], major, minor = at[again], major[again], minor[again]
    return order


class WaveletRanks:
    """How often a symbol occurs before a position, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> shift) & 1 == 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``end`` entries."""
        start = np.zeros_like(end)
        for shift, before, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FmIndex:
    """Finds every occurrence of phrases in a sequence of symbols below ``n_symbols``; 0 separates texts."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 16):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1].astype(np.int32)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.ranks = WaveletRanks(self.last, n_symbols)
        # Positions are kept for every few symbols and for the first of each text, where walking back ends.
        self.sampled = (order % sample_every == 0) | (self.last == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.below[symbol] + self.ranks.count(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence. Row i of ``phrases`` ends in its ``lengths[i]`` symbols."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        found = []
        for step in range(phrases.shape[1] + 1):
            whole = lengths[which] == step
            found.append((which[whole], low[whole], high[whole]))
            which, low, high = which[~whole], low[~whole], high[~whole]
            if not len(which):
                break
            symbol = phrases[which, -1 - step]
            low, high = self._back(symbol, low), self._back(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        which, low, high = (np.concatenate(x) for x in zip(*found))
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows]
            positions[open_[known]] = self.samples[self.sample_at[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self._back(self.last[rows], rows)
            steps += 1
        return positions
