"""A compressed full-text index over word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, in one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            packed = np.packbits(ones.astype(bool), bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.first = self._place(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & low)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._place(symbols, at) - self.first[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in their order, by doubling the length they are compared on."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


class FMIndex:
    """Index over pieces of text, given as one array of word numbers and the length of each piece."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        words = np.unique(words, return_inverse=True)[1]
        pieces = len(lengths)
        ends = np.cumsum(lengths)
        # Every piece ends with a symbol of its own, so that no match runs on into the next piece.
        self.text = np.insert(words + pieces, ends, np.arange(pieces))
        self.start = ends - lengths + np.arange(pieces)
        n_symbols = int(self.text.max()) + 1
        self.below = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=n_symbols))])
        self.wavelet = WaveletMatrix(self.text[suffix_array(self.text) - 1], n_symbols)

    def recurs(self, start: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from each place of the indexed text are there at least twice.

        Backward search takes one more word to the left in each step; a pattern that is down to
        one match, itself, needs no further steps.
        """
        alive, last = np.arange(len(start)), self.text[start + length - 1]
        low, high = self.below[last], self.below[last + 1]
        for back in range(length - 2, -1, -1):
            many = high - low > 1
            alive, low, high = alive[many], low[many], high[many]
            if not len(alive):
                break
            symbol = self.text[start[alive] + back]
            low, high = (self.below[symbol] + self.wavelet.rank(symbol, x) for x in (low, high))
        found = np.zeros(len(start), bool)
        found[alive[high - low > 1]] = True
        return found
