"""A compressed full-text index over word numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros end a sequence; each counts as a symbol of its own, lower than all others.
    """
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    step = 0
    while True:
        key = rank.copy()
        if step:
            key *= n + 1
            key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step = step * 2 or 1


class FmIndex:
    """Counts occurrences of word sequences in ``symbols``, extending them leftwards.

    ``symbols`` holds sequences that each end with a zero; ``weights`` says how often
    the sequence at each position occurs. The text before each sorted suffix is kept as
    a wavelet matrix: one packed bit vector per bit of a symbol, with running counts.
    """

    def __init__(self, symbols: np.ndarray, weights: np.ndarray):
        order = suffix_order(symbols)
        self.mass = np.concatenate([[0], np.cumsum(weights[order])])
        size = int(symbols.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        column, self.levels = symbols[order - 1], []
        origin, every = np.zeros(size, np.int64), np.arange(size)
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (column >> shift) & 1 == 1
            padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
            padded[:len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((shift, words, before, len(bits) - int(bits.sum())))
            origin = self._down(self.levels[-1], every, origin)
            column = np.concatenate([column[~bits], column[bits]])
        self.origin = origin

    @staticmethod
    def _down(level, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions into the half of the next level that holds their symbol."""
        shift, words, before, zeros = level
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[block] + np.bitwise_count(words[block] & below)
        return np.where((symbols >> shift) & 1 == 1, zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sequences that have one more symbol on their left."""
        both, at = np.concatenate([symbols, symbols]), np.concatenate([low, high])
        for level in self.levels:
            at = self._down(level, both, at)
        at += self.first[both] - self.origin[both]
        return at[:len(low)], at[len(low):]

    def longest(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray, least: int = 2) -> np.ndarray:
        """How far leftwards from ``end`` each range of ``text`` still occurs ``least`` times.

        Returns the position at which the count falls below that, or begin - 1.
        """
        result, rows = begin - 1, np.arange(len(begin))
        at, low, high = end.copy(), np.zeros(len(begin), np.int64), np.full(len(begin), len(self.mass) - 1)
        while len(rows):
            low, high = self.extend(text[at], low, high)
            good = (self.mass[high] - self.mass[low] >= least) & (text[at] > 0)
            result[rows[~good]] = at[~good]
            at = at - 1
            keep = good & (at >= begin[rows])
            rows, at, low, high = rows[keep], at[keep], low[keep], high[keep]
        return result


def repeated_windows(symbols: np.ndarray, weights: np.ndarray, starts: np.ndarray,
                     counts: np.ndarray, window: int) -> np.ndarray:
    """For each position of ``symbols``: whether the window that starts there occurs twice or more.

    Sequence i has ``counts[i]`` windows from ``starts[i]`` on. Where a range does not
    occur twice, neither does any window around it, and where it does, so do all within.
    Symbols that occur once end a sequence as zeros do, and a sequence that has a copy
    needs no search.
    """
    change = np.zeros(len(symbols) + 1, np.int64)
    known, symbols = np.unique(np.where(np.bincount(symbols, weights)[symbols] > 1, symbols, 0), return_inverse=True)
    symbols = symbols + (known[0] > 0)
    index = FmIndex(symbols, weights)

    def mark(first, last):
        np.add.at(change, first, 1)
        np.add.at(change, last + 1, -1)

    first, last = starts, starts + counts - 1
    copied = weights[starts] > 1
    mark(first[copied], last[copied])
    first, last = first[~copied], last[~copied]
    while len(first):
        stop = index.longest(symbols, first, last + window - 1)
        some = stop < last
        mark(stop[some] + 1, last[some])
        # The last window is new: look from the other side, at the first one.
        a, b = first[~some], last[~some] - 1
        a, b = a[a <= b], b[a <= b]
        stop_a = index.longest(symbols, a, a + window - 1)
        hit = stop_a < a
        mark(a[hit], a[hit])
        first = np.concatenate([first[some], np.where(hit, a + 1, stop_a + 1)])
        last = np.concatenate([stop[some], b])
        left = first <= last
        first, last = first[left], last[left]
    return np.cumsum(change[:-1]) > 0
