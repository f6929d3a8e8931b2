"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits in words of 64 with the number of ones before each."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed[: len(packed) // 8 * 8].view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class FmIndex:
    """Index of a text of whole numbers, in which 0 ends a passage and is never searched.

    ``longest`` is the length of the longest passage with its end mark.
    """

    def __init__(self, text: np.ndarray, longest: int) -> None:
        n = len(text)
        marks = text == 0
        rank = np.where(marks, np.cumsum(marks) - 1, text.astype(np.int64) + marks.sum())
        step = 1
        while True:  # order by twice as many words each time
            behind = np.zeros(n, np.int64)
            behind[:-step] = rank[step:] + 1
            key = (rank << 32) | behind
            order = np.argsort(key)
            key = key[order]
            rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
            step *= 2
            if step >= longest or rank[order[-1]] == n - 1 or step >= n:
                break
        self.positions = order
        last = text[order - 1].astype(np.int64)
        self.less = np.concatenate(([0], np.cumsum(np.bincount(last))))
        self.bits = range(max(int(last.max(initial=0)).bit_length(), 1) - 1, -1, -1)
        self.levels, self.zeros = [], []
        for bit in self.bits:
            ones = (last >> bit & 1).astype(bool)
            self.levels.append(BitRanks(ones))
            self.zeros.append(n - int(ones.sum()))
            last = np.concatenate((last[~ones], last[ones]))
        symbols = np.arange(len(self.less) - 1)
        self.shift = self.less[:-1] - self._sink(symbols, np.zeros(len(symbols), np.int64))

    def _sink(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, level, zeros in zip(self.bits, self.levels, self.zeros):
            ones = level.ones(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def back(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of backward search for bounds ``at`` and the words before them."""
        return self.shift[symbols] + self._sink(symbols, at)

    def first_places(self, starts: np.ndarray, length: int, text: np.ndarray) -> np.ndarray:
        """For each passage ``text[start : start + length]``, where the text first has it."""
        found, alive = starts.copy(), np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.positions))
        for k in range(length - 1, -1, -1):
            symbols = text[starts[alive] + k]
            low, high = self.back(symbols, low), self.back(symbols, high)
            more = high - low > 1  # else the passage itself is the only one
            alive, low, high = alive[more], low[more], high[more]
        if len(alive):
            firsts, which = np.unique(low, return_index=True)
            bounds = np.stack([firsts, high[which]], axis=1).ravel()
            least = np.minimum.reduceat(np.append(self.positions, len(text)), bounds)[::2]
            found[alive] = least[np.searchsorted(firsts, low)]
        return found
